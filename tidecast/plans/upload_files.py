"""Jobs over uploaded CSV files as users send them: each with its own columns in its
own order, and dates in a format that nobody stated."""

from __future__ import annotations

from math import nan

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.dates import upload_day
from tidecast.session import landed
from tidecast.sources.headered_files import read_headered_files

TARGET = "sales_data_current"


def ingest_upload_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """One table from a folder of uploads (``upload_id=<id>/<file>.csv``), and the
    rejected files with the reason.

    A file is rejected as a whole if it has no target column, repeats a column name, or
    has a record with more fields than its header or without a valid date. The date
    column is ``date`` or, without one, the first. Columns are matched by name; those that
    a file lacks are null, as are empty fields and values that are no number or flag.
    """
    records, files = read_headered_files(spark, folder, "upload_id")
    value = F.col("record").getItem
    day = F.when(F.map_contains_key("record", "date"), value("date")).otherwise(
        F.col("record")[F.col("first_column")])
    rows = landed(records.select(
        "upload_id", "record_no", (F.col("n_fields") > F.col("n_columns")).alias("too_long"),
        upload_day(day).alias("date"),
        *[F.nullif(value(c).try_cast("double"), F.lit(nan)).alias(c) for c in (TARGET, "temperature")],
        value("promo").try_cast("boolean").alias("promo"), value("note").alias("note")), "upload_rows")
    faults = rows.groupBy("upload_id").agg(
        F.min(F.when(F.col("too_long"), F.col("record_no"))).alias("too_long"),
        F.min(F.when(F.col("date").isNull(), F.col("record_no"))).alias("no_date"))
    reason = F.coalesce(
        "problem", F.when(~F.array_contains("columns", TARGET), f"no column {TARGET}"),
        F.concat(F.lit("more fields than the header in record "), F.col("too_long").cast("string")),
        F.concat(F.lit("no valid date in record "), F.col("no_date").cast("string")))
    judged = landed(files.join(faults, "upload_id", "left").select(
        "upload_id", "encoding", "columns", reason.alias("reason")), "upload_files")
    accepted = rows.join(judged.where("reason is null").select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", F.col("record_no").alias("row_no"), "date", TARGET, "temperature", "promo", "note")
    return accepted, judged.where("reason is not null")


#: What the parts of a date format may hold: digits only, as many as stated.
PARTS = {"yyyy": r"[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}


def written_day(text: str | Column, date_format: str) -> Column:
    """The day that ``text`` names in ``date_format`` (such as ``d/M/yyyy``), or null if it
    is written otherwise, has anything before or after, or is no day of the calendar."""
    pattern, rest = "", date_format
    while rest:
        part = next((p for p in PARTS if rest.startswith(p)), None)
        pattern += PARTS[part] if part else "\\" + rest[0]
        rest = rest[len(part or rest[0]):]
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format))


def date_formats(rows: DataFrame, keys: list[str], text: str, formats: list[str]) -> DataFrame:
    """Per file (``keys``): the ``formats`` that all its date texts fit, in the order given;
    ``status``: none, one or ambiguous; and the first and last day under the only format
    that fits, else null.

    Every row votes with one bit per format and a file's votes are and-ed, so rows are
    reduced before they are exchanged. A null text fits no format.
    """
    days = [written_day(text, f) for f in formats]
    votes = sum((F.when(d.isNotNull(), 1 << i).otherwise(0) for i, d in enumerate(days)), F.lit(0))
    spans = [end(f"_day{i}").alias(f"{end.__name__}{i}") for i in range(len(formats)) for end in (F.min, F.max)]
    found = rows.select(*keys, votes.alias("_votes"), *[d.alias(f"_day{i}") for i, d in enumerate(days)]
                        ).groupBy(*keys).agg(F.bit_and("_votes").alias("_votes"), *spans)
    fitting = F.filter(F.array(*[F.when(F.col("_votes").bitwiseAND(1 << i) != 0, f)
                                 for i, f in enumerate(formats)]), lambda f: f.isNotNull())

    def of_only(end: str) -> Column:
        return F.coalesce(*[F.when(F.col("_votes") == 1 << i, F.col(f"{end}{i}"))
                            for i in range(len(formats))])

    count = F.bit_count("_votes")
    return found.select(
        *keys, fitting.alias("formats"),
        F.when(count == 0, "none").when(count == 1, "one").otherwise("ambiguous").alias("status"),
        of_only("min").alias("first_date"), of_only("max").alias("last_date"))


def parse_dates(rows: DataFrame, keys: list[str], text: str, formats: list[str],
                out: str = "date") -> DataFrame:
    """Add ``out``: the day of each row's date text in the one format that its whole file
    fits; null in files that no format or several fit (see `date_formats`)."""
    chosen = date_formats(rows, keys, text, formats).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.when(F.col("status") == "one", F.col("formats")[0]).alias("_format"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    day = F.coalesce(*[F.when(F.col("_format") == f, written_day(text, f)) for f in formats])
    return rows.join(chosen, same, "left").withColumn(out, day).drop("_format", *[f"_{k}" for k in keys])
