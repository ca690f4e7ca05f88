"""tidecast: sales preparation, backtesting and forecasting as Spark DataFrame jobs.

The package turns raw sales data (user uploads, shop invoices, weekly store
sales, marketplace orders, landed weather responses) into model-ready series,
scores simple and learned predictors on time-ordered holdouts, and produces
multi-day forecasts, for many series at once.

Layout:

* ``functions``  -- Column expressions (date parsing, signs, formatting).
* ``operators``  -- DataFrame -> DataFrame building blocks (features, splits,
  metrics, scaling, joins, recursion, stacking, training logs).
* ``sources``    -- readers and writers (uploads, CSV, weather JSON, fit registry).
* ``models``     -- boosted trees, seasonal model and dense network as Spark jobs.
* ``plans``      -- end-to-end jobs over named tables, each ``(spark, tables_dir)``.
* ``streaming``  -- incremental versions of the preparation jobs.
"""

__all__ = ["functions", "operators", "sources", "models", "plans", "streaming"]
