"""Course-catalog analytics on Spark.

The package turns a stored crawl of a university course catalog and the catalog
tables loaded from earlier crawls into clean, queryable DataFrames:

* ``sources``   -- reading the stored tables, the crawl, a relational database;
* ``functions`` -- column expressions shared by the jobs (HTML text, course codes);
* ``operators`` -- DataFrame-to-DataFrame jobs (extraction, loading, cleaning,
  prerequisite parsing, reports, merges, student records, reviews, graphs);
* ``plans``     -- multi-step batch jobs that write tables (ingest, cleaning,
  parsing, the full refresh);
* ``streaming`` -- Structured Streaming versions of the incremental jobs;
* ``cli``       -- ``python -m catalog_engine``: list the jobs, run one, or run the
  whole batch.

Every job is built from Spark's own column functions so that Catalyst can push
filters into the Parquet scan, prune columns and keep the work in generated code.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
