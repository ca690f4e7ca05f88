"""Reading delimited text files whose encoding is not known in advance.

Spark's text readers replace undecodable bytes instead of failing, so a
Latin-1 file read as UTF-8 silently loses its accented letters. Files are
therefore read as ISO-8859-1, which keeps every byte as one character. A file
whose lines are all valid UTF-8 then gets its texts decoded as such. Both reads
work in splits, and files meet their encoding in a join, so neither a large file
nor a large number of files is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The encoding that keeps every byte as a character.
BYTES = "ISO-8859-1"


def source_path() -> Column:
    """The file a row comes from. The reported path is a URI, in which a blank is
    written %20."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def as_utf8(text: str | Column) -> Column:
    """The UTF-8 reading of a text that was read as `BYTES`."""
    return F.encode(text, BYTES).cast("string")


def file_encodings(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(path, encoding)`` for every file matching ``glob`` under ``folder``."""
    lines = (spark.read.option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").text(folder))
    return lines.groupBy(source_path().alias("path")).agg(
        F.when(F.min(F.is_valid_utf8("value")), F.lit("UTF-8"))
        .otherwise(F.lit("ISO-8859-1")).alias("encoding"))


def read_csv_any_encoding(spark: SparkSession, folder: str, schema: str,
                          glob: str = "*.csv") -> DataFrame:
    """Headered CSV files, each read in its own encoding, with the source file and
    its encoding as columns. A row that does not fit ``schema`` fails the read."""
    options = {"header": True, "mode": "FAILFAST", "encoding": BYTES,
               "pathGlobFilter": glob, "recursiveFileLookup": True}
    rows = spark.read.schema(schema).options(**options).csv(folder)
    found = rows.withColumn("source_file", source_path()).join(
        file_encodings(spark, folder, glob).withColumnRenamed("path", "source_file"), "source_file")
    utf8 = F.col("encoding") == "UTF-8"
    return found.select(
        *[F.when(utf8, as_utf8(f.name)).otherwise(F.col(f.name)).alias(f.name)
          if f.dataType == T.StringType() else f.name for f in rows.schema],
        "source_file", "encoding")
