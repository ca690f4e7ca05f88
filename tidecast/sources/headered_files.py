"""Reading a folder of CSV files that do not share a header.

Spark's CSV reader applies one schema to all files. Here it only finds the records
(quoted line breaks included); each record is then split into fields, and the fields
are named by the header of their own file. Columns may come in any order and number,
files may be UTF-8 or ISO-8859-1, and a malformed file is reported instead of ending
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import landed
from tidecast.sources.encoding import BYTES, as_utf8, source_path

#: A field after its comma: quoted, with quotes inside it doubled, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def record_fields(record: str | Column) -> Column:
    """The fields of a raw CSV record as texts; empty ones are null."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)

    def plain(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inside).otherwise(field), F.lit(""))

    return F.transform(parts, plain)


def read_headered_files(spark: SparkSession, folder: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Records and files of ``folder``, which has one subfolder ``<key>=<value>/`` per file.

    Records: ``key``, ``record_no`` (from 1, in file order), ``n_fields``, ``n_columns`` and
    ``record``, a map from column name to text with null for empty or absent fields.
    Files: ``key``, ``encoding``, ``columns`` and ``problem``, null where the header is
    sound. Files with a problem have no records; a file without any line isn't listed.
    """
    options = {"header": False, "multiLine": True, "encoding": BYTES, "escape": '"',
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    # one column is declared, so a record of several fields comes back as it is written
    scan = spark.read.schema(f"only string, record string, `{key}` string").options(**options).csv(folder)
    quoted = F.concat(F.lit('"'), F.replace("only", F.lit('"'), F.lit('""')), F.lit('"'))
    # a file is read by one task from top to bottom, so its numbers have no gaps
    lines = landed(scan.select(
        key, source_path().alias("file"), F.monotonically_increasing_id().alias("nth"),
        F.coalesce("record", quoted, F.lit("")).alias("record")), "records")
    starts = lines.groupBy("file").agg(
        F.min("nth").alias("start"), F.min(F.is_valid_utf8(as_utf8("record"))).alias("utf8"))

    text = F.when(F.col("utf8"), as_utf8("record")).otherwise(F.col("record"))
    names = F.transform(record_fields(text), lambda c: F.coalesce(F.replace(c, F.lit("﻿")), F.lit("")))
    heads = lines.join(starts, "file").where("nth = start").select(
        "file", key, "start", "utf8", names.alias("columns"))
    problem = F.when(F.size(F.array_distinct("columns")) < F.size("columns"), "a column name is repeated")
    heads = landed(heads.withColumn("problem", problem), "headers")

    fields = lines.drop(key).join(heads.where("problem is null"), "file").where("nth > start").select(
        key, (F.col("nth") - F.col("start")).alias("record_no"), "columns", record_fields(text).alias("fields"))
    records = fields.select(
        key, "record_no", F.size("fields").alias("n_fields"), F.size("columns").alias("n_columns"),
        F.map_from_arrays("columns", F.transform(
            "columns", lambda _, i: F.get("fields", i))).alias("record"),
        F.col("columns")[0].alias("first_column"))
    files = heads.select(key, F.when(F.col("utf8"), "UTF-8").otherwise(BYTES).alias("encoding"),
                         "columns", "problem")
    return records, files
