"""The analyses.

Each module holds, per analysis, a pure transform (input DataFrames in, result
DataFrame out) and a job ``name_job(spark, source_dir, results_dir=None)`` that
reads the feeds with their explicit schemas, runs the transform and publishes
the result and side outputs as tables.  Expected-result SQL stating what an analysis
returns sits beside it as a ``*_SQL`` constant (DuckDB dialect, tables
registered as views under their feed names); the tests compare the two.
"""
