"""farebox: taxi-trip ELT and analytics on Apache Spark.

The package ingests monthly trip files, API pages and nested ride records,
cleans and loads them into partitioned Parquet tables, builds a star schema
with a monthly revenue mart, runs data-quality checks, answers ad-hoc and
dashboard queries, and trains a tip regression model. Every step is a
DataFrame plan; Spark does the work.

Layout:

* ``functions`` - column expressions (parsing, fingerprints, labels).
* ``sources`` - readers for Parquet, CSV, JSON pages and JDBC tables.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning,
  staging, star schema, merges, layouts, quality checks, nested records).
* ``ml`` - tip-model features, training, evaluation and scoring.
* ``plans`` - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs over arriving files.
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming"]
