"""Reading user sales files: headered CSV, rejected when empty or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sales_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A headered CSV file or folder of files. With a declared ``schema`` the
    types are taken from it; without one they are inferred (one extra pass).
    A malformed row fails the read, and a file without data rows is rejected."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if not df.columns or df.limit(1).count() == 0:
        raise ValueError(f"no data rows in {path}")
    return df
