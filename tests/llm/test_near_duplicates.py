"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tidecast.llm.components import connected_components
from tidecast.llm.near_duplicates import near_duplicates

SMALL_LETTERS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL_LETTERS))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_of_all_pairs(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def test_families_of_copies(spark):
    """Copies of one base around the threshold, chains of edits, short and odd texts."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts: list[str | None] = [edited(rng, base, rng.randint(1, 6)) for _ in range(150)]
    texts += [" ".join(base).upper()] * 20 + [None, "", " ", "one two", "One  two", "one", "a b c d e"] * 2
    chain = [f"c{i}" for i in range(60)]
    for _ in range(20):
        chain = edited(rng, chain, 1).split()
        texts.append(" ".join(chain))
    expected = groups_of_all_pairs(dict(enumerate(texts)))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component long")
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]])) for r in rows)


def test_odd_and_empty_tables(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [True]
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(200, 260)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert {found[i] for i in range(100, 141)} == {100}
    assert {found[i] for i in [500, *range(200, 260)]} == {200}
    assert 7 not in found
