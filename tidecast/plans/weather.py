"""Weather jobs over landed responses of an hourly weather service.

A payload is one JSON response per location and day. It is parsed once with a
fixed schema; daily means are computed inside the row with higher-order array
functions, so the hourly records are never exploded or shuffled. Requests
(city name and date span) are resolved to coordinates by exact name, the
first city in file order winning, and expanded into one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import wall_clock
from tidecast.sources.tables import read_table

# The twelve hourly measures: output column -> path inside an hourly record.
MEASURES = {
    "temperature": ("temperature",),
    "feels_like": ("feels_like",),
    "wind_chill": ("wind_chill",),
    "dew_point": ("dew_point",),
    "cloud_cover": ("cloud_cover",),
    "pressure": ("pressure",),
    "ozone": ("ozone",),
    "humidity": ("humidity",),
    "wind_speed": ("wind", "speed"),
    "wind_gusts": ("wind", "gusts"),
    "wind_angle": ("wind", "angle"),
    "precipitation": ("precipitation", "total"),
}

PAYLOAD_SCHEMA = (
    "data ARRAY<STRUCT<date: STRING, temperature: DOUBLE, feels_like: DOUBLE, "
    "wind_chill: DOUBLE, dew_point: DOUBLE, cloud_cover: DOUBLE, pressure: DOUBLE, "
    "ozone: DOUBLE, humidity: DOUBLE, wind: STRUCT<speed: DOUBLE, gusts: DOUBLE, "
    "angle: DOUBLE>, precipitation: STRUCT<total: DOUBLE>>>"
)


def _field(record: Column, path: tuple[str, ...]) -> Column:
    out = record
    for p in path:
        out = out.getField(p)
    return out


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``data``: the response's hourly records (null when the response has
    no data list or a JSON null there)."""
    return payloads.withColumn("data", F.from_json("payload", PAYLOAD_SCHEMA)["data"])


def hourly_rows(payloads: DataFrame) -> DataFrame:
    """One row per hourly record, missing values left missing."""
    parsed = parse_payloads(payloads)
    ex = parsed.select("lat", "lng", "date", "fetched_at",
                       F.posexplode("data").alias("position", "r"))
    return ex.select(
        "lat", "lng", "date", "fetched_at", F.col("position").cast("int"),
        wall_clock(F.col("r.date"), "yyyy-MM-dd'T'HH:mm:ss").alias("hour"),
        *[_field(F.col("r"), path).cast("double").alias(name)
          for name, path in MEASURES.items()])


def daily_means(data: Column) -> dict[str, Column]:
    """Mean of each measure over a day's records, a missing value counting as
    0; computed in place on the array."""
    n = F.size(data).cast("double")

    def adder(path):
        return lambda acc, r: acc + F.coalesce(_field(r, path), F.lit(0.0))

    return {name: F.aggregate(data, F.lit(0.0), adder(path)) / n
            for name, path in MEASURES.items()}


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The effective response per location and day: the latest fetch, ties
    going to the payload text that sorts last."""
    best = payloads.groupBy("lat", "lng", "date").agg(
        F.max(F.struct("fetched_at", "payload")).alias("b"))
    return best.select("lat", "lng", "date", F.col("b.fetched_at").alias("fetched_at"),
                       F.col("b.payload").alias("payload"))


def daily_weather(latest: DataFrame) -> DataFrame:
    """Per location and day: ``has_data`` (a non-null data list), ``hours`` and
    the twelve daily means (null for an empty day)."""
    parsed = parse_payloads(latest)
    d = F.col("data")
    means = {k: F.when(F.size(d) > 0, v) for k, v in daily_means(d).items()}
    return parsed.select("lat", "lng", "date", "fetched_at",
                         d.isNotNull().alias("has_data"),
                         F.coalesce(F.size(d), F.lit(0)).cast("int").alias("hours"),
                         *[v.alias(k) for k, v in means.items()])


def resolve_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Each request with the coordinates of the first city (lowest rank) whose
    ``city_ascii`` equals the request's text exactly; unmatched requests keep
    null coordinates."""
    w = Window.partitionBy("city_ascii").orderBy("city_rank")
    first = (cities.select("city_ascii", "city_id", "lat", "lng", "city_rank")
             .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
             .drop("_rn", "city_rank"))
    return requests.join(first, "city_ascii", "left")


def request_days(resolved: DataFrame) -> DataFrame:
    """One row per matched request and day of its span (start after end: none)."""
    s = F.to_date("start_date", "yyyy-MM-dd")
    e = F.to_date("end_date", "yyyy-MM-dd")
    valid = resolved.filter(F.col("lat").isNotNull() & (s <= e))
    return valid.select("request_id", "lat", "lng", s.alias("start"), e.alias("end"),
                        F.explode(F.sequence(s, e)).alias("date"))


# ---------------------------------------------------------------- queries


def weather_hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses flattened into one row per hourly record."""
    return hourly_rows(read_table(spark, tables_dir, "weather_payloads"))


def request_geocoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather request resolved to one city's id and coordinates."""
    req = read_table(spark, tables_dir, "weather_requests")
    cities = read_table(spark, tables_dir, "cities")
    return resolve_requests(req, cities).select("request_id", "city_ascii", "city_id",
                                                "lat", "lng")


def _spans_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = read_table(spark, tables_dir, "weather_requests")
    cities = read_table(spark, tables_dir, "cities")
    days = request_days(resolve_requests(req, cities))
    daily = daily_weather(latest_payloads(read_table(spark, tables_dir, "weather_payloads")))
    return days.join(daily, ["lat", "lng", "date"], "left").withColumn(
        "done", F.coalesce(F.col("has_data"), F.lit(False)))


def city_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean weather per request and day, stopping at the first day
    without a usable response; empty days give no row."""
    spans = _spans_with_status(spark, tables_dir)
    w = Window.partitionBy("request_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0)
    stopped = F.max((~F.col("done")).cast("int")).over(w) > 0
    kept = spans.withColumn("_stopped", stopped).filter(
        ~F.col("_stopped") & (F.col("hours") > 0))
    return kept.select("request_id", "date", *MEASURES.keys())


def run_city_daily_weather(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write one headered CSV folder per request, days in order."""
    from tidecast.sources.sinks import write_by_key
    write_by_key(city_daily_weather(spark, tables_dir), out_path, ["request_id"], ["date"])


def weather_fetch_resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the next day to fetch, days done and days left."""
    req = read_table(spark, tables_dir, "weather_requests")
    resolved = resolve_requests(req, read_table(spark, tables_dir, "cities"))
    spans = _spans_with_status(spark, tables_dir)
    nxt = spans.groupBy("request_id").agg(
        F.min(F.when(~F.col("done"), F.col("date"))).alias("next_date"),
        F.first("start").alias("start"), F.first("end").alias("end"))
    out = resolved.select("request_id", "lat", "lng").join(nxt, "request_id", "left")
    valid = F.col("start").isNotNull()
    total = F.datediff("end", "start") + 1
    return out.select(
        "request_id",
        F.when(valid, F.col("lat")).alias("lat"),
        F.when(valid, F.col("lng")).alias("lng"),
        "next_date",
        F.when(~valid, F.lit(0))
        .when(F.col("next_date").isNull(), total)
        .otherwise(F.datediff("next_date", "start")).cast("int").alias("days_done"),
        F.when(~valid | F.col("next_date").isNull(), F.lit(0))
        .otherwise(F.datediff("end", "next_date") + 1).cast("int").alias("days_left"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the weather jobs return, over the raw tables
# registered as views under their names; the tests compare the jobs with them.

_RECORD_FIELDS = {
    "temperature": "$.temperature", "feels_like": "$.feels_like",
    "wind_chill": "$.wind_chill", "dew_point": "$.dew_point",
    "cloud_cover": "$.cloud_cover", "pressure": "$.pressure", "ozone": "$.ozone",
    "humidity": "$.humidity", "wind_speed": "$.wind.speed", "wind_gusts": "$.wind.gusts",
    "wind_angle": "$.wind.angle", "precipitation": "$.precipitation.total",
}

WEATHER_HOURLY_ROWS_SQL = """
WITH recs AS (
  SELECT lat, lng, date, fetched_at,
         unnest(json_extract(payload, '$.data[*]')) AS r,
         generate_subscripts(json_extract(payload, '$.data[*]'), 1) - 1 AS position
  FROM weather_payloads
  WHERE json_type(payload, '$.data') = 'ARRAY'
)
SELECT lat, lng, date, fetched_at, position::INT AS position,
  try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%dT%H:%M:%S') AS hour, """ + ", ".join(
    f"try_cast(json_extract_string(r, '{p}') AS DOUBLE) AS {k}"
    for k, p in _RECORD_FIELDS.items()) + "\nFROM recs"

REQUEST_GEOCODING_SQL = """
WITH first AS (
  SELECT city_ascii, city_id, lat, lng FROM cities
  QUALIFY row_number() OVER (PARTITION BY city_ascii ORDER BY city_rank) = 1
)
SELECT r.request_id, r.city_ascii, f.city_id, f.lat, f.lng
FROM weather_requests r LEFT JOIN first f ON r.city_ascii = f.city_ascii"""

_SPANS_SQL = """
first AS (
  SELECT city_ascii, lat, lng FROM cities
  QUALIFY row_number() OVER (PARTITION BY city_ascii ORDER BY city_rank) = 1
),
req AS (
  SELECT r.request_id, f.lat, f.lng, r.start_date::DATE AS s, r.end_date::DATE AS e
  FROM weather_requests r LEFT JOIN first f ON r.city_ascii = f.city_ascii
),
days AS (
  SELECT request_id, lat, lng, s, e, unnest(range(s, e + 1, INTERVAL 1 DAY))::DATE AS date
  FROM req WHERE lat IS NOT NULL AND s <= e
),
latest AS (
  SELECT lat, lng, date, payload FROM weather_payloads
  QUALIFY row_number() OVER (PARTITION BY lat, lng, date
                             ORDER BY fetched_at DESC, payload DESC) = 1
),
status AS (
  SELECT d.*, l.payload,
    coalesce(json_type(l.payload, '$.data') = 'ARRAY', false) AS done
  FROM days d LEFT JOIN latest l ON d.lat = l.lat AND d.lng = l.lng AND d.date = l.date
)"""

CITY_DAILY_WEATHER_SQL = "WITH " + _SPANS_SQL + """,
kept AS (
  SELECT * FROM status
  QUALIFY sum(CASE WHEN done THEN 0 ELSE 1 END) OVER (
            PARTITION BY request_id ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 0
),
recs AS (SELECT request_id, date, unnest(json_extract(payload, '$.data[*]')) AS r FROM kept)
SELECT request_id, date, """ + ", ".join(
    f"avg(coalesce(try_cast(json_extract_string(r, '{p}') AS DOUBLE), 0)) AS {k}"
    for k, p in _RECORD_FIELDS.items()) + "\nFROM recs GROUP BY request_id, date"

WEATHER_FETCH_RESUME_PLAN_SQL = "WITH " + _SPANS_SQL + """,
nxt AS (
  SELECT request_id, min(date) FILTER (WHERE NOT done) AS next_date, any_value(s) AS s,
         any_value(e) AS e
  FROM status GROUP BY request_id
)
SELECT r.request_id,
  CASE WHEN n.s IS NOT NULL THEN r.lat END AS lat,
  CASE WHEN n.s IS NOT NULL THEN r.lng END AS lng,
  n.next_date,
  (CASE WHEN n.s IS NULL THEN 0 WHEN n.next_date IS NULL THEN n.e - n.s + 1
        ELSE n.next_date - n.s END)::INT AS days_done,
  (CASE WHEN n.s IS NULL OR n.next_date IS NULL THEN 0
        ELSE n.e - n.next_date + 1 END)::INT AS days_left
FROM req r LEFT JOIN nxt n ON r.request_id = n.request_id"""


def weather_fetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days a resumed fetch asks for: per request, every day from its
    ``next_date`` to its end date at its coordinates. Requests with nothing
    left contribute no day, so a rerun after completion fetches nothing."""
    plan = weather_fetch_resume_plan(spark, tables_dir).filter(F.col("days_left") > 0)
    return plan.select("request_id", "lat", "lng", F.explode(F.sequence(
        F.col("next_date"), F.date_add("next_date", F.col("days_left") - 1))).alias("date"))

WEATHER_FETCH_LIST_SQL = "WITH " + _SPANS_SQL + """,
nxt AS (
  SELECT request_id, min(date) FILTER (WHERE NOT done) AS next_date, any_value(e) AS e,
         any_value(lat) AS lat, any_value(lng) AS lng
  FROM status GROUP BY request_id
)
SELECT request_id, lat, lng, unnest(range(next_date, e + 1, INTERVAL 1 DAY))::DATE AS date
FROM nxt WHERE next_date IS NOT NULL"""
