"""loglens: log and clickstream analytics as Spark DataFrame and Structured Streaming jobs.

The package is organised by concern:

* ``sources``   - reading the raw tables, topic messages and text lines; file sinks.
* ``functions`` - column expressions shared by many jobs (splitting, parsing, rounding).
* ``operators`` - reusable table operators (top-n per group, keyed scans, merges, lookups).
* ``plans``     - the analytics jobs themselves, one module per domain.
* ``streaming`` - Structured Streaming versions of the jobs that run continuously.

Every job is a plain function from DataFrames (or a session and a data folder) to a
DataFrame, so Catalyst sees one plan per report and can prune, push down and
re-plan it at run time.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
