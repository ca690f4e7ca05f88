"""Jobs over user sales uploads: validation, the model-ready feature table,
naive backtests, splits, scalers, sequence samples and forecast seeds.

An upload is one user file: rows ``(upload_id, row_no, date text, target,
extras)``. It is accepted only when every date text parses; rejected uploads
never reach a feature table. Within an upload rows are ordered by the written
day, then by ``row_no`` (file line), which makes the order total.

Every per-upload step is a window or an aggregate partitioned by
``upload_id``; Spark plans one hash exchange on it for the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns, upload_day
from tidecast.functions.numeric import fixed_text
from tidecast.operators.features import build_features
from tidecast.operators.metrics import add_movements, backtest_metrics
from tidecast.operators.splits import floor_share, order_series, train_val_test_labels
from tidecast.sources.tables import read_table

KEYS = ["upload_id"]
ORDER = ["date", "row_no"]
LAGS = [f"lag_{k}" for k in range(1, 8)]
# The model inputs of an upload's feature table, in the order models see them.
MODEL_INPUTS = LAGS + ["prev_sales", "prev_pct_change", "prev_movement", "dayofweek",
                       "quarter", "month", "year", "dayofyear", "temperature", "promo"]
CALENDAR = ["dayofweek", "quarter", "month", "year", "dayofyear"]
FEATURE_COLUMNS = (["upload_id", "row_no", "date", "sales", "temperature", "promo", "note"]
                   + LAGS + ["prev_sales", "pct_change", "prev_pct_change", "movement",
                             "prev_movement"] + CALENDAR)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_uploads")


# Windows run over contiguous chunks of so many rows (see
# tidecast.operators.hot_series): an ordinary upload is one chunk, a huge one many.
CHUNK_ROWS = 250_000


def parse_uploads(raw: DataFrame) -> DataFrame:
    """Rename the date text to ``date_text``, add the parsed ``date`` and the
    per-upload ``accepted`` flag (no bad date anywhere in the upload)."""
    g = Window.partitionBy(*KEYS)
    out = raw.withColumnRenamed("date", "date_text").withColumn("date", upload_day("date_text"))
    return out.withColumn("accepted", F.min(F.col("date").isNotNull()).over(g))


def accepted_rows(raw: DataFrame, hot: bool = False) -> DataFrame:
    """Rows of accepted uploads only, with the parsed ``date``. With ``hot``
    the acceptance test is an aggregate (partial per task) and a semi-join,
    so no upload is gathered into one task."""
    if not hot:
        return parse_uploads(raw).filter("accepted").drop("accepted")
    parsed = raw.withColumnRenamed("date", "date_text").withColumn(
        "date", upload_day("date_text"))
    good = parsed.groupBy(*KEYS).agg(F.count_if(F.col("date").isNull()).alias("_bad")).filter(
        "_bad = 0")
    return parsed.join(good.select(*KEYS), KEYS, "left_semi")


def validation_report(raw: DataFrame) -> DataFrame:
    """Per upload: row count, bad dates, repeated dates, null targets, the
    date span, and whether it is accepted (no bad date)."""
    day = upload_day("date")
    rows = raw.select("upload_id", day.alias("day"), "sales_data_current")
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("day").isNull()).cast("bigint").alias("bad_dates"),
        (F.count("day") - F.count_distinct("day")).cast("bigint").alias("repeated_dates"),
        F.count_if(F.col("sales_data_current").isNull()).cast("bigint").alias("null_targets"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    ).withColumn("accepted", F.col("bad_dates") == 0)


ZERO_FILLED = ["sales", "temperature"] + LAGS + ["prev_sales", "pct_change", "prev_pct_change"]


def features_from_rows(rows: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Feature table of accepted upload rows (see :func:`upload_feature_table`),
    with each row's ``position`` in its upload and the upload's size ``n``.
    With ``chunk_rows`` the windows run in chunks of that many rows."""
    from tidecast.operators.hot_series import chunked_features
    from tidecast.functions.numeric import finite_or_null

    base = rows.select(
        "upload_id", "row_no", "date",
        F.col("sales_data_current").alias("sales"),
        "temperature",
        F.coalesce(F.col("promo").cast("int"), F.lit(0)).alias("promo"),
        "note",
    )
    if chunk_rows:
        out = chunked_features(base, KEYS, y="sales", day="date", tie="row_no",
                               chunk_rows=chunk_rows)
        out = out.withColumns({c: F.coalesce(finite_or_null(F.col(c)), F.lit(0.0))
                               .cast("double") for c in ZERO_FILLED})
    else:
        out = build_features(base, KEYS, ORDER, y="sales", day="date",
                             zero_fill_cols=ZERO_FILLED)
        out = order_series(out, KEYS, ORDER)
    return out.select(*FEATURE_COLUMNS, "position", "n")


def feature_table(raw: DataFrame, chunk_rows: int | None = CHUNK_ROWS) -> DataFrame:
    """The feature table with ``position`` and ``n``, by one plan for uploads of
    any size. Without ``chunk_rows`` each upload is one window."""
    return features_from_rows(accepted_rows(raw, hot=bool(chunk_rows)), chunk_rows)


# ---------------------------------------------------------------- queries


def upload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance and data-quality counts for every upload."""
    return validation_report(read_uploads(spark, tables_dir))


def upload_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted upload as its model-ready feature table: lags 1-7, the
    previous value, percentage change (over values carried across nulls),
    movement, their previous-row values and calendar parts; nulls become 0."""
    return feature_table(read_uploads(spark, tables_dir)).select(*FEATURE_COLUMNS)


def positioned_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with ``position`` and ``n``, as the other upload jobs
    use it."""
    return feature_table(read_uploads(spark, tables_dir))


def _positioned(features: DataFrame) -> DataFrame:
    if "position" in features.columns and "n" in features.columns:
        return features
    return order_series(features, KEYS, ORDER)


def with_test_flag(features: DataFrame, ratio: float = 0.8) -> DataFrame:
    out = _positioned(features)
    return out.withColumn("in_test", F.col("position") > floor_share("n", ratio))


def naive_backtest(features: DataFrame) -> DataFrame:
    """Score the previous-value predictor on each upload's last 20% of rows."""
    test = with_test_flag(features).filter("in_test").select(
        "upload_id", "date", "row_no", "movement",
        F.col("sales").alias("actual"), F.col("prev_sales").alias("prediction"))
    return backtest_metrics(test, KEYS, ORDER, movement="movement",
                            metrics=("mse", "rmse", "mae", "mape", "acc_sign",
                                     "acc_up", "acc_stored"))


def upload_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-value backtest per accepted upload: MSE, RMSE, MAE, MAPE and the
    sign, up and stored movement accuracies over the holdout."""
    return naive_backtest(positioned_feature_table(spark, tables_dir))


def backtest_metric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest's RMSE and sign accuracy as display text (``12.34``, ``56.78%``)."""
    m = upload_naive_backtest(spark, tables_dir)
    return m.select("upload_id", fixed_text("rmse", 2).alias("rmse_text"),
                    fixed_text("acc_sign", 2, "%").alias("acc_sign_text"))


def backtest_report(features: DataFrame) -> DataFrame:
    """Every row with its actual; on holdout rows the previous-value prediction,
    both sign movements and whether they disagree."""
    flagged = with_test_flag(features)
    test_keys = ["upload_id", "in_test"]
    moved = add_movements(flagged.withColumns({
        "actual": F.col("sales"), "prediction": F.col("prev_sales")}),
        test_keys, ORDER)
    t = F.col("in_test")
    return moved.select(
        "upload_id", "row_no", "date", "in_test", "actual",
        F.when(t, F.col("prediction")).alias("prediction"),
        F.when(t, F.col("actual_move")).alias("actual_move"),
        F.when(t, F.col("predicted_move")).alias("predicted_move"),
        F.when(t, F.col("actual_move") != F.col("predicted_move")).alias("mismatch"),
    )


def upload_backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table behind backtest charts, one row per upload row."""
    return backtest_report(positioned_feature_table(spark, tables_dir))


def upload_first_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted uploads with repeated days dropped, keeping each day's first
    row in file order."""
    rows = accepted_rows(read_uploads(spark, tables_dir))
    w = Window.partitionBy("upload_id", "date").orderBy("row_no")
    return (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("upload_id", "date", "row_no", "sales_data_current", "temperature",
                    "promo"))


def split_labels(rows: DataFrame) -> DataFrame:
    return train_val_test_labels(rows, KEYS, ORDER).select(
        "upload_id", "row_no", "date", "position", "split")


def upload_split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / validation / test label of every accepted upload row (64/16/20)."""
    return split_labels(accepted_rows(read_uploads(spark, tables_dir)))


def with_training_stats(features: DataFrame, inputs=MODEL_INPUTS,
                        ratio: float = 0.8) -> DataFrame:
    """Add ``is_train`` plus per-input training mean ``<c>__mean`` and
    population deviation ``<c>__scale`` (1 where 0) as upload-wide windows,
    so scaling needs no join and no extra shuffle."""
    out = _positioned(features)
    out = out.withColumns({"train_rows": floor_share("n", ratio)})
    out = out.withColumn("is_train", F.col("position") <= F.col("train_rows"))
    g = Window.partitionBy(*KEYS)
    stats = {}
    for c in inputs:
        x = F.when(F.col("is_train"), F.col(c).cast("double"))
        sd = F.stddev_pop(x).over(g)
        stats[f"{c}__mean"] = F.avg(x).over(g)
        stats[f"{c}__scale"] = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return out.withColumns(stats)


def scaler_fit(features: DataFrame, inputs=MODEL_INPUTS, ratio: float = 0.8) -> DataFrame:
    """Long scaler table: one row per upload and model input with the training
    mean and population deviation (1 where 0)."""
    out = _positioned(features)
    train = out.filter(F.col("position") <= floor_share("n", ratio))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("train_rows")]
    for c in inputs:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m__{c}"), F.stddev_pop(x).alias(f"s__{c}")]
    wide = train.groupBy(*KEYS).agg(*aggs)
    stacked = wide.select(
        "upload_id", "train_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("mean"),
                     F.col(f"s__{c}").alias("sd"))
            for c in inputs])).alias("s"))
    return stacked.select(
        "upload_id", F.col("s.feature").alias("feature"), F.col("s.mean").alias("mean"),
        F.when(F.col("s.sd") == 0, F.lit(1.0)).otherwise(F.col("s.sd")).alias("scale"),
        "train_rows")


def feature_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload and model input: training mean and population
    deviation, the scaler that models standardize with."""
    return scaler_fit(positioned_feature_table(spark, tables_dir))


def standardized(features: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Every row's inputs as ``(x - training mean) / training scale``."""
    stats = with_training_stats(features, inputs).filter(F.col("train_rows") > 0)
    return stats.select(
        "upload_id", "row_no", "date", "sales",
        *[((F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__scale")).alias(c)
          for c in inputs])


def upload_standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs standardized with each upload's training scaler."""
    return standardized(positioned_feature_table(spark, tables_dir))


def sequence_samples(features: DataFrame, length: int = 24, ratio: float = 0.8,
                     val_share: float = 0.25, cols=CALENDAR,
                     chunk_rows: int | None = None) -> DataFrame:
    """Sequence-model samples: each row after the first ``length`` of its part
    (training or test part) with the ``length`` preceding rows' calendar parts.
    The last ``floor(m * val_share)`` training samples validate. With
    ``chunk_rows`` the windows are built in chunks (for very large uploads)."""
    from tidecast.operators.hot_series import chunked_windows
    out = with_test_flag(features, ratio)
    n_train = floor_share("n", ratio)
    out = out.withColumn("_j", F.when(F.col("in_test"), F.col("position") - n_train)
                         .otherwise(F.col("position")))
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    part_keys = ["upload_id", "in_test"]
    if chunk_rows:
        out = chunked_windows(out, part_keys, vec, length, chunk_rows=chunk_rows)
    else:
        w = Window.partitionBy(*part_keys).orderBy(*ORDER)
        out = out.withColumn("window", F.collect_list(vec).over(w.rowsBetween(-length, -1)))
    out = out.filter(F.col("_j") > length)
    # m training samples; the last floor(m * val_share) of them validate
    m = F.greatest(n_train - length, F.lit(0))
    n_val = F.floor(m.cast("double") * F.lit(val_share))
    sample_set = (F.when(F.col("in_test"), F.lit("test"))
                  .when(F.col("_j") - length > m - n_val, F.lit("validation"))
                  .otherwise(F.lit("train")))
    return out.select("upload_id", "row_no", "date", sample_set.alias("sample_set"),
                      "window", F.col("sales").alias("target"))


def upload_sequence_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples for the sequence network: 24 preceding calendar rows per target."""
    return sequence_samples(positioned_feature_table(spark, tables_dir), chunk_rows=CHUNK_ROWS)


def seed_state(features: DataFrame, keys=KEYS, order=ORDER, k: int = 7) -> DataFrame:
    """The latest row of each series and its last ``k`` targets, newest first:
    the state a recursive forecast starts from."""
    from tidecast.operators.recursion import latest_observations
    carry = ["pct_change", "movement", "prev_sales", "prev_pct_change", "prev_movement"]
    seeds = latest_observations(features, keys, order, y="sales", k=k, carry=carry)
    return seeds.select(*keys, "last_date", F.col("recent")[0].alias("last_sales"), "recent",
                        *carry)


def forecast_seed_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload: the last row, its last 7 targets and change state."""
    return seed_state(positioned_feature_table(spark, tables_dir))


def future_calendar(last_dates: DataFrame, keys, horizon: int = 14,
                    step_days: int = 1, last: str = "last_date") -> DataFrame:
    """``horizon`` future days after each series' last date, with calendar parts."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    out = last_dates.select(*keys, last, F.explode(F.sequence(F.lit(1), F.lit(horizon)))
                            .alias("step"))
    out = out.withColumn("date", F.date_add(F.col(last), F.col("step") * step_days))
    return out.select(*keys, F.col("step").cast("int"), "date",
                      *[v.alias(n) for n, v in calendar_columns("date").items()])


def forecast_calendar(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """The future days a forecast fills for each accepted upload, with calendar parts."""
    rows = accepted_rows(read_uploads(spark, tables_dir))
    last = rows.groupBy("upload_id").agg(F.max("date").alias("last_date"))
    return future_calendar(last, ["upload_id"], horizon)


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the upload jobs return, over the raw tables
# registered as views under their names; the tests compare the jobs with them.

UPLOAD_DAY_SQL = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "(( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"
    "|(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+-][0-9]{2}:[0-9]{2}))?$') "
    "THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END"
)

ACCEPTED_ROWS_SQL = f"""
parsed AS (
  SELECT upload_id, row_no, {UPLOAD_DAY_SQL} AS day, sales_data_current, temperature,
         promo, note
  FROM sales_uploads
),
accepted AS (
  SELECT * FROM parsed
  WHERE upload_id NOT IN (SELECT upload_id FROM parsed WHERE day IS NULL)
)"""

UPLOAD_FEATURES_SQL = ACCEPTED_ROWS_SQL + """,
f1 AS (
  SELECT *,
    lag(sales_data_current, 1) OVER w AS l1, lag(sales_data_current, 2) OVER w AS l2,
    lag(sales_data_current, 3) OVER w AS l3, lag(sales_data_current, 4) OVER w AS l4,
    lag(sales_data_current, 5) OVER w AS l5, lag(sales_data_current, 6) OVER w AS l6,
    lag(sales_data_current, 7) OVER w AS l7,
    last_value(sales_data_current IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND CURRENT ROW) AS f
  FROM accepted
  WINDOW w AS (PARTITION BY upload_id ORDER BY day, row_no)
),
f2 AS (
  SELECT *, lag(f) OVER (PARTITION BY upload_id ORDER BY day, row_no) AS f_prev FROM f1
),
f3 AS (
  SELECT *,
    CASE WHEN f IS NULL OR f_prev IS NULL OR f_prev = 0 THEN 0.0
         WHEN isinf(100.0 * (f / f_prev - 1)) THEN 0.0
         ELSE 100.0 * (f / f_prev - 1) END AS pct,
    CASE WHEN sales_data_current IS NULL THEN 0
         ELSE sign(sales_data_current - coalesce(l1, 0))::INT END AS mv
  FROM f2
),
features AS (
  SELECT upload_id, row_no, day AS date,
    coalesce(sales_data_current, 0)::DOUBLE AS sales,
    coalesce(temperature, 0)::DOUBLE AS temperature,
    (CASE WHEN promo THEN 1 ELSE 0 END)::INT AS promo, note,
    coalesce(l1, 0)::DOUBLE AS lag_1, coalesce(l2, 0)::DOUBLE AS lag_2,
    coalesce(l3, 0)::DOUBLE AS lag_3, coalesce(l4, 0)::DOUBLE AS lag_4,
    coalesce(l5, 0)::DOUBLE AS lag_5, coalesce(l6, 0)::DOUBLE AS lag_6,
    coalesce(l7, 0)::DOUBLE AS lag_7,
    coalesce(l1, 0)::DOUBLE AS prev_sales,
    pct::DOUBLE AS pct_change,
    coalesce(lag(pct) OVER w, 0)::DOUBLE AS prev_pct_change,
    mv::INT AS movement,
    coalesce(lag(mv) OVER w, 0)::INT AS prev_movement,
    (isodow(day) - 1)::INT AS dayofweek, quarter(day)::INT AS quarter,
    month(day)::INT AS month, year(day)::INT AS year, dayofyear(day)::INT AS dayofyear
  FROM f3
  WINDOW w AS (PARTITION BY upload_id ORDER BY day, row_no)
),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY date, row_no) AS pos,
         count(*) OVER (PARTITION BY upload_id) AS n
  FROM features
)"""

UPLOAD_FEATURE_TABLE_SQL = "WITH " + UPLOAD_FEATURES_SQL + """
SELECT upload_id, row_no, date, sales, temperature, promo, note, lag_1, lag_2, lag_3,
       lag_4, lag_5, lag_6, lag_7, prev_sales, pct_change, prev_pct_change, movement,
       prev_movement, dayofweek, quarter, month, year, dayofyear
FROM features"""

UPLOAD_VALIDATION_REPORT_SQL = f"""
WITH p AS (SELECT upload_id, {UPLOAD_DAY_SQL} AS day, sales_data_current FROM sales_uploads)
SELECT upload_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE day IS NULL)::BIGINT AS bad_dates,
       (count(day) - count(DISTINCT day))::BIGINT AS repeated_dates,
       count(*) FILTER (WHERE sales_data_current IS NULL)::BIGINT AS null_targets,
       min(day) AS first_date, max(day) AS last_date,
       count(*) FILTER (WHERE day IS NULL) = 0 AS accepted
FROM p GROUP BY upload_id"""

UPLOAD_NAIVE_BACKTEST_SQL = "WITH " + UPLOAD_FEATURES_SQL + """,
test AS (
  SELECT upload_id, date, row_no, sales AS y, prev_sales AS p, movement,
         lag(sales) OVER w AS py, lag(prev_sales) OVER w AS pp
  FROM positioned WHERE pos > floor(n * 0.8)
  WINDOW w AS (PARTITION BY upload_id ORDER BY date, row_no)
)
SELECT upload_id, count(*)::BIGINT AS test_rows,
  avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
  avg(abs(y - p)) AS mae,
  avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
  100.0 * avg(CASE WHEN coalesce(sign(y - py), 0) = coalesce(sign(p - pp), 0)
                   THEN 1.0 ELSE 0.0 END) AS acc_sign,
  100.0 * avg(CASE WHEN coalesce(y > py, false) = coalesce(p > pp, false)
                   THEN 1.0 ELSE 0.0 END) AS acc_up,
  100.0 * avg(CASE WHEN movement = sign(p - coalesce(pp, 0)) THEN 1.0 ELSE 0.0 END)
    AS acc_stored
FROM test GROUP BY upload_id"""

UPLOAD_BACKTEST_REPORT_SQL = "WITH " + UPLOAD_FEATURES_SQL + """,
flagged AS (SELECT *, pos > floor(n * 0.8) AS in_test FROM positioned),
moved AS (
  SELECT *, coalesce(sign(sales - lag(sales) OVER w), 0)::INT AS am,
            coalesce(sign(prev_sales - lag(prev_sales) OVER w), 0)::INT AS pm
  FROM flagged WINDOW w AS (PARTITION BY upload_id, in_test ORDER BY date, row_no)
)
SELECT upload_id, row_no, date, in_test, sales AS actual,
  CASE WHEN in_test THEN prev_sales END AS prediction,
  CASE WHEN in_test THEN am END AS actual_move,
  CASE WHEN in_test THEN pm END AS predicted_move,
  CASE WHEN in_test THEN am <> pm END AS mismatch
FROM moved"""

UPLOAD_FIRST_PER_DATE_SQL = "WITH " + ACCEPTED_ROWS_SQL + """
SELECT upload_id, day AS date, row_no, sales_data_current, temperature, promo
FROM accepted
QUALIFY row_number() OVER (PARTITION BY upload_id, day ORDER BY row_no) = 1"""

UPLOAD_SPLIT_LABELS_SQL = "WITH " + ACCEPTED_ROWS_SQL + """,
p AS (
  SELECT upload_id, row_no, day AS date,
         row_number() OVER (PARTITION BY upload_id ORDER BY day, row_no) AS position,
         count(*) OVER (PARTITION BY upload_id) AS n
  FROM accepted
)
SELECT upload_id, row_no, date, position::BIGINT AS position,
  CASE WHEN position <= floor(floor(n * 0.8) * 0.8) THEN 'train'
       WHEN position <= floor(n * 0.8) THEN 'validation' ELSE 'test' END AS split
FROM p"""

FORECAST_SEED_STATE_SQL = "WITH " + UPLOAD_FEATURES_SQL + """
SELECT upload_id, date AS last_date, sales AS last_sales,
  list_reverse(list(sales) OVER (PARTITION BY upload_id ORDER BY date, row_no
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS recent,
  pct_change, movement, prev_sales, prev_pct_change, prev_movement
FROM positioned
QUALIFY pos = n"""

FORECAST_CALENDAR_SQL = "WITH " + ACCEPTED_ROWS_SQL + """,
last AS (SELECT upload_id, max(day) AS l FROM accepted GROUP BY upload_id),
steps AS (SELECT upload_id, s::INT AS step, (l + s::INT) AS date
          FROM last, range(1, 15) t(s))
SELECT upload_id, step, date, (isodow(date) - 1)::INT AS dayofweek,
  quarter(date)::INT AS quarter, month(date)::INT AS month, year(date)::INT AS year,
  dayofyear(date)::INT AS dayofyear
FROM steps"""

FEATURE_SCALER_FIT_SQL = "WITH " + UPLOAD_FEATURES_SQL + """,
train AS (SELECT * FROM positioned WHERE pos <= floor(n * 0.8)),
long AS (
  UNPIVOT (SELECT upload_id, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, prev_sales,
                  prev_pct_change, prev_movement::DOUBLE AS prev_movement,
                  dayofweek::DOUBLE AS dayofweek, quarter::DOUBLE AS quarter,
                  month::DOUBLE AS month, year::DOUBLE AS year,
                  dayofyear::DOUBLE AS dayofyear, temperature, promo::DOUBLE AS promo
           FROM train)
  ON COLUMNS(* EXCLUDE (upload_id)) INTO NAME feature VALUE v
),
tr AS (SELECT upload_id, count(*) AS train_rows FROM train GROUP BY upload_id)
SELECT l.upload_id, feature, avg(v) AS mean,
  CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale,
  any_value(tr.train_rows)::BIGINT AS train_rows
FROM long l JOIN tr USING (upload_id)
GROUP BY l.upload_id, feature"""


# ------------------------------------------------------------------ writers


def run_upload_feature_table(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the feature table partitioned by upload. A run replaces exactly
    the partitions of the uploads it read: accepted uploads get their new
    rows, rejected uploads a single marker row (null ``row_no``) in place of
    any earlier rows, so no later reader sees rows of a rejected upload.
    Rerunning after a stop rewrites the same partitions with the same rows."""
    from tidecast.sources.sinks import replace_partitions
    raw = read_uploads(spark, tables_dir)
    feats = feature_table(raw)
    report = validation_report(raw)
    markers = report.filter(~F.col("accepted")).select("upload_id")
    out = feats.unionByName(markers, allowMissingColumns=True)
    replace_partitions(out, out_path, ["upload_id"])


def load_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table without the markers of rejected uploads."""
    from tidecast.sources.sinks import read_partitions
    return read_partitions(spark, path, ["upload_id"]).filter(F.col("row_no").isNotNull()).select(
        *FEATURE_COLUMNS)


def run_upload_validation_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the report per upload; later jobs read only accepted uploads."""
    from tidecast.sources.sinks import replace_partitions
    replace_partitions(upload_validation_report(spark, tables_dir), out_path, ["upload_id"])


def run_upload_backtest_report(spark: SparkSession, tables_dir: str, out_path: str,
                               result_id: str) -> None:
    """Write the backtest rows under ``result_id``; rerunning a result
    replaces only that result's rows."""
    from tidecast.sources.sinks import replace_partitions
    rows = upload_backtest_report(spark, tables_dir).withColumn("result_id", F.lit(result_id))
    replace_partitions(rows, out_path, ["result_id"])


def run_feature_scaler_fit(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Store each upload's scaler for later scoring; a refit replaces it."""
    from tidecast.sources.sinks import replace_partitions
    replace_partitions(feature_scaler_fit(spark, tables_dir), out_path, ["upload_id"])


def _fixed_text_sql(x: str, suffix: str = "") -> str:
    r = f"(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"
    text = f"printf('%.2f', CASE WHEN {r} = 0 THEN 0.0 ELSE {r} END)"
    if suffix:
        text = f"({text} || '{suffix}')"
    return f"CASE WHEN isfinite({x}) THEN {text} END"


BACKTEST_METRIC_TEXT_SQL = ("WITH m AS (" + UPLOAD_NAIVE_BACKTEST_SQL + ")\nSELECT upload_id, "
                            + _fixed_text_sql("rmse") + " AS rmse_text, "
                            + _fixed_text_sql("acc_sign", "%") + " AS acc_sign_text FROM m")

_INPUT_SQL = {c: (f"{c}::DOUBLE" if c in ("prev_movement", "dayofweek", "quarter", "month",
                                        "year", "dayofyear", "promo") else c)
              for c in MODEL_INPUTS}

UPLOAD_STANDARDIZED_FEATURES_SQL = "WITH " + UPLOAD_FEATURES_SQL + """,
stats AS (
  SELECT upload_id, """ + ",\n    ".join(
    f"avg({e}) AS m_{c}, CASE WHEN stddev_pop({e}) = 0 THEN 1.0 ELSE stddev_pop({e}) END AS s_{c}"
    for c, e in _INPUT_SQL.items()) + """
  FROM positioned WHERE pos <= floor(n * 0.8) GROUP BY upload_id
)
SELECT p.upload_id, p.row_no, p.date, p.sales, """ + ", ".join(
    f"({e} - m_{c}) / s_{c} AS {c}" for c, e in _INPUT_SQL.items()) + """
FROM positioned p JOIN stats USING (upload_id)"""

UPLOAD_SEQUENCE_SAMPLES_SQL = "WITH " + UPLOAD_FEATURES_SQL + """,
parts AS (SELECT *, pos > floor(n * 0.8) AS in_test FROM positioned),
w AS (
  SELECT upload_id, row_no, date, in_test, sales,
    row_number() OVER x AS j,
    list([dayofweek::DOUBLE, quarter::DOUBLE, month::DOUBLE, year::DOUBLE,
          dayofyear::DOUBLE]) OVER (x ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS "window"
  FROM parts WINDOW x AS (PARTITION BY upload_id, in_test ORDER BY date, row_no)
),
s AS (
  SELECT *, count(*) OVER (PARTITION BY upload_id, in_test) AS m,
    row_number() OVER (PARTITION BY upload_id, in_test ORDER BY date, row_no) AS k
  FROM w WHERE j > 24
)
SELECT upload_id, row_no, date,
  CASE WHEN in_test THEN 'test' WHEN k > m - floor(m * 0.25) THEN 'validation'
       ELSE 'train' END AS sample_set, "window", sales AS target
FROM s"""
