"""What several corpus operators share: reading, stored tables, folds, joins on
hot keys, and moving tokenizer files to the tasks."""

from __future__ import annotations

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import state_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table in the cluster's shared checkpoint
    folder and read it back: later steps neither recompute it nor lose it with
    an executor."""
    path = state_dir(df.sparkSession, f"tables/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key written as text; null keys: null."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def hashed_share(share: float, *keys: str) -> Column:
    """Whether a row is in the part of about ``share`` of all rows that the hash of its
    keys picks: the same rows in every run, however the table is partitioned."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) < int(min(1.0, share) * (1 << 52))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_join(rows: DataFrame, table: DataFrame, key: str, by: str,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table`` (one row per ``key``) where some keys may hold
    a large part of all rows.

    Rows of a key are spread over as many salts as there are shuffle
    partitions, by the hash of ``by``; the table's row is copied only to the
    salts that occur, so neither side gathers a hot key in one task.
    """
    salts = shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)))
    copies = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


class TokenizerFile:
    """The text of a tokenizer file, read where the job starts and sent to the
    tasks, so that executors need no copy of the file (a few MB, fixed)."""

    def __init__(self, path: str):
        self.text = Path(path).read_text(encoding="utf-8")
        self.digest = hashlib.sha256(self.text.encode()).hexdigest()

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenizerFile) and self.digest == other.digest


class ModelFile:
    """The bytes of a binary model file, sent to the tasks like `TokenizerFile`."""

    def __init__(self, path: str):
        self.data = Path(path).read_bytes()
        self.digest = hashlib.sha256(self.data).hexdigest()

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ModelFile) and self.digest == other.digest


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
