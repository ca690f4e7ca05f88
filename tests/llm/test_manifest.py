"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tidecast.llm.manifest import documents_manifest, manifest, row_digest

RUN = 16
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of nodes, and every node's siblings on the way there."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % RUN
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + RUN])))
        nodes = [sha(*nodes[at:at + RUN]) for at in range(0, len(nodes), RUN)]
        places = [at // RUN for at in places]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id -> leaf, subroot, root, digest of its siblings, root after tampering."""
    names = sorted({r[3] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = [sorted((r for r in rows if r[3] == n), key=lambda r: r[0]) for n in names]
    leaves = [[leaf(r[0], r[3], r[2], r[4], r[1]) for r in g] for g in groups]
    trees = [climb(nodes) for nodes in leaves]
    root, outer = climb([top for top, _ in trees])
    found = {}
    for group, nodes, (top, paths), end in zip(groups, leaves, trees, outer):
        for row, own, path in zip(group, nodes, paths):
            path, node = path + end, own
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1]:
                small = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1])
                node = leaf(row[0], row[3], row[2], row[4], small)
            for before, after in path:
                node = sha(before, node, after)
            found[row[0]] = own, top, root, sha(*[b + a for b, a in path]), node
    return found


@pytest.mark.parametrize("sources", [["a"], ["é", None, "a", "aa", "B", "", "😀"],
                                     [f"s{i}" for i in range(40)]])
def test_every_row_has_its_path(spark, tmp_path, sources):
    # one source holds most rows; some hold one
    rows = [(7 * i % 1009, None if i % 50 == 3 else f"Text É {i}", None if i % 9 == 0 else "en",
             sources[i] if i < len(sources) else sources[0], i) for i in range(700)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in documents_manifest(spark, str(tmp_path)).collect()}
    assert {i: tuple(r[1:6]) for i, r in found.items()} == expected(rows)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found.values())
    assert 0 < sum(not r["verified"] for r in found.values()) < 250


def test_odd_rows(spark, odd_docs, no_docs):
    def leaves(docs):
        return docs.withColumn("leaf", row_digest(docs["doc_id"], docs["text"]))

    repeated = leaves(odd_docs.union(odd_docs)).withColumn("node", odd_docs["length"])
    found = manifest(repeated, "source", "doc_id").collect()
    assert len(found) == repeated.count() and len({r["root"] for r in found}) == 1
    assert {r["row"]["node"] for r in found} == {1}
    assert manifest(leaves(no_docs), "source", "doc_id").count() == 0
