"""candlewick: Spark jobs for candle (OHLCV) series, forecast requests and service telemetry.

Subpackages
-----------
sources    readers and parsers for the raw tables (payload JSON, log lines, metric text)
functions  Column expressions shared by the operators (finiteness, outcome names, grades)
operators  DataFrame-in / DataFrame-out building blocks
plans      named jobs: each takes ``(spark, table_dir)`` and returns a DataFrame
streaming  Structured Streaming versions of the jobs that run continuously
"""

__version__ = "0.1.0"
