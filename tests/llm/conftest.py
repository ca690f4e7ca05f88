"""Small made-up texts that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, special and repeated texts (all invented)."""
    rng = random.Random(5)
    letters = "ab the in g \n\t'sSé€😀1²_-=/.,\x1c한 "
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    return [None, "", "   ", "\n\n", "x", "<|endoftext|>a <|endoftext|>", "a" * 4000, "word " * 9000,
            "don't I'LL  two  blanks\n next", "same text twice.", "same text twice.", *mixed]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with a null key and a clashing extra column."""
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(odd_texts)] + [(None, "no key", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as length", "2 as component")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
