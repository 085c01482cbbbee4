"""Billing and profitability analytics for a laboratory business, on Spark.

The package turns raw spreadsheet extracts (billing, sample-to-practice
mappings, cost pools, company P&L, collectors) into typed tables, estimates
expected revenue from each practice's collection history, allocates
territory costs by volume and produces practice, territory, payer-mix and
company reports.  Every operator is a DataFrame-in, DataFrame-out function
so that Catalyst plans whole reports as one lazy query.

Layout:

* ``functions`` -- column expressions (money, dates, text) and period tokens.
* ``sources``   -- table readers and writers (snapshots, partitions, logs).
* ``operators`` -- loaders, cleaning, keyed updates, rates, profitability and
  report operators over DataFrames.
* ``plans``     -- ready-to-run jobs of ``(spark, tables_dir, ...)`` that read
  the raw tables of a folder and return a report DataFrame.
* ``streaming`` -- incremental and Structured Streaming loaders.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
