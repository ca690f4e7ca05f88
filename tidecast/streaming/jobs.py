"""Incremental versions of the preparation jobs, as Structured Streaming
queries with checkpoints.

* invoice lines  -> daily sales (a streaming aggregate keyed by day, no
  watermark, so late lines of any age still count);
* weather payloads -> daily means per location (latest fetch wins; a later
  fetch without data removes the day);
* epoch logs -> each run's best epoch (restarts overwrite epochs);
* sales uploads -> the feature table (an upload's rows are recomputed when
  any of them arrives; an upload that turns out rejected loses its rows).

Each ``start_*`` function returns the running query; each registered job
runs its stream over the given table to completion (``availableNow``) in a
fresh folder under the session's checkpoint folder, then reads the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.plans import uploads as U
from tidecast.plans.retail import invoice_lines_with_day
from tidecast.plans.training_logs import best_checkpoint
from tidecast.plans.weather import MEASURES, daily_weather, latest_payloads
from tidecast.session import state_dir
from tidecast.sources.tables import SCHEMAS
from tidecast.streaming.upsert import BATCH, BUCKET, BucketUpsert, replace_keys_sink

BUCKETS = 64


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None,
                file_name: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` from ``folder`` with the table's
    declared schema; ``file_name`` (a glob) selects files in a shared folder."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stream a whole table of ``tables_dir``, be it one file or a folder of parts."""
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, f"{tables_dir}/{name}", table)
    return read_stream(spark, tables_dir, table, file_name=name)


def _run_folder(spark: SparkSession, job: str) -> str:
    return state_dir(spark, f"{job}/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- invoices


def start_invoice_daily_stream(lines: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Daily line count and exact sales, upserting changed days by date."""
    daily = invoice_lines_with_day(lines).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("sales_exact"))
    writer = (daily.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace_keys_sink(table, "date")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_invoice_daily(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.select(F.col("date").cast("date").alias("date"),
                    F.col("lines").cast("bigint").alias("lines"),
                    F.coalesce(F.col("sales_exact"), F.lit(0)).cast("double").alias("sales"))


def invoice_stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shop sales kept up to date as invoice lines stream in."""
    run = _run_folder(spark, "invoice_stream_daily_sales")
    lines = table_stream(spark, tables_dir, "invoice_lines")
    start_invoice_daily_stream(lines, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_invoice_daily(spark, f"{run}/table")


# ----------------------------------------------------------------- weather

WEATHER_COLUMNS = ["lat", "lng", "date", "fetched_at", "hours", *MEASURES.keys()]


def _weather_result(landed: DataFrame) -> DataFrame:
    latest = latest_payloads(landed.drop(BATCH))
    buckets = landed.select("lat", "lng", BUCKET).distinct()
    daily = daily_weather(latest).filter(F.col("has_data") & (F.col("hours") > 0))
    return daily.join(buckets, ["lat", "lng"]).select(*WEATHER_COLUMNS, BUCKET)


def weather_upsert(run: str) -> BucketUpsert:
    return BucketUpsert(f"{run}/landing", f"{run}/table", ["lat", "lng"], BUCKETS,
                        _weather_result)


def start_weather_stream(payloads: DataFrame, sink: BucketUpsert, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (payloads.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weather_payload_stream_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean weather per location from streamed responses, latest fetch winning."""
    run = _run_folder(spark, "weather_payload_stream_daily")
    sink = weather_upsert(run)
    payloads = table_stream(spark, tables_dir, "weather_payloads")
    start_weather_stream(payloads, sink, f"{run}/checkpoint").awaitTermination()
    return sink.read(spark).select(*WEATHER_COLUMNS)


# -------------------------------------------------------------- epoch logs


def _epoch_result(landed: DataFrame) -> DataFrame:
    buckets = landed.select("run_id", BUCKET).distinct()
    return best_checkpoint(landed.drop(BUCKET, BATCH)).join(buckets, "run_id")


def epoch_upsert(run: str) -> BucketUpsert:
    return BucketUpsert(f"{run}/landing", f"{run}/table", ["run_id"], BUCKETS, _epoch_result)


def epoch_log_stream_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's best epoch tracked while its epoch log streams in."""
    run = _run_folder(spark, "epoch_log_stream_best")
    sink = epoch_upsert(run)
    logs = table_stream(spark, tables_dir, "epoch_logs")
    (logs.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(sink)
     .trigger(availableNow=True).start().awaitTermination())
    return sink.read(spark).select("run_id", "epochs", "best_epoch", "best_val_error",
                                   "restarted")


# ----------------------------------------------------------------- uploads

STREAM_FEATURES = ["upload_id", "row_no", "date", "sales", "lag_1", "lag_7", "prev_sales",
                   "pct_change", "movement", "dayofweek"]


def _upload_result(landed: DataFrame) -> DataFrame:
    buckets = landed.select("upload_id", BUCKET).distinct()
    # a row that was uploaded again counts as its latest batch has it
    values = [c for c in landed.columns if c not in ("upload_id", "row_no", BUCKET, BATCH)]
    latest = landed.groupBy("upload_id", "row_no").agg(
        F.max(F.struct(BATCH, *values)).alias("_row"))
    feats = U.feature_table(latest.select("upload_id", "row_no",
                                          *[F.col("_row")[c].alias(c) for c in values]))
    return feats.select(*STREAM_FEATURES).join(buckets, "upload_id")


def upload_upsert(run: str) -> BucketUpsert:
    return BucketUpsert(f"{run}/landing", f"{run}/table", ["upload_id"], BUCKETS,
                        _upload_result)


def upload_stream_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload feature table maintained as upload rows stream in."""
    run = _run_folder(spark, "upload_stream_feature_upsert")
    sink = upload_upsert(run)
    rows = table_stream(spark, tables_dir, "sales_uploads")
    (rows.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(sink)
     .trigger(availableNow=True).start().awaitTermination())
    return sink.read(spark).select(*STREAM_FEATURES)


# ------------------------------------------------------ reference SQL (DuckDB)
# Each stream must end equal to a batch statement over all rows.


def _reference_sql():
    from tidecast.plans import training_logs, uploads, weather
    from tidecast.plans.retail import AMOUNT_SQL, INVOICE_DAY_SQL
    invoice = f"""
SELECT {INVOICE_DAY_SQL} AS date, count(*)::BIGINT AS lines,
  coalesce(sum({AMOUNT_SQL}), 0)::DOUBLE AS sales
FROM invoice_lines GROUP BY 1"""
    fields = weather._RECORD_FIELDS
    weather_sql = """
WITH latest AS (
  SELECT lat, lng, date, fetched_at, payload FROM weather_payloads
  QUALIFY row_number() OVER (PARTITION BY lat, lng, date
                             ORDER BY fetched_at DESC, payload DESC) = 1
),
good AS (
  SELECT * FROM latest
  WHERE json_type(payload, '$.data') = 'ARRAY' AND json_array_length(payload, '$.data') > 0
),
recs AS (
  SELECT lat, lng, date, fetched_at, unnest(json_extract(payload, '$.data[*]')) AS r FROM good
)
SELECT lat, lng, date, fetched_at, count(*)::INT AS hours, """ + ", ".join(
        f"avg(coalesce(try_cast(json_extract_string(r, '{p}') AS DOUBLE), 0)) AS {k}"
        for k, p in fields.items()) + "\nFROM recs GROUP BY lat, lng, date, fetched_at"
    upload = ("WITH " + uploads.UPLOAD_FEATURES_SQL + "\nSELECT "
              + ", ".join(STREAM_FEATURES) + " FROM features")
    return {"invoice_stream_daily_sales": invoice,
            "weather_payload_stream_daily": weather_sql,
            "epoch_log_stream_best": training_logs.EPOCH_BEST_CHECKPOINT_SQL,
            "upload_stream_feature_upsert": upload}


REFERENCE_SQL = _reference_sql()
INVOICE_STREAM_DAILY_SALES_SQL = REFERENCE_SQL["invoice_stream_daily_sales"]
WEATHER_PAYLOAD_STREAM_DAILY_SQL = REFERENCE_SQL["weather_payload_stream_daily"]
EPOCH_LOG_STREAM_BEST_SQL = REFERENCE_SQL["epoch_log_stream_best"]
UPLOAD_STREAM_FEATURE_UPSERT_SQL = REFERENCE_SQL["upload_stream_feature_upsert"]
