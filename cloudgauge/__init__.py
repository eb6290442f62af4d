"""Inventory, health, quota and capacity metrics for private cloud service databases.

The package reads the tables behind a cloud's identity, compute, block storage and
networking services (from Parquet dumps or over JDBC), derives metric families from
them as Spark DataFrame jobs, and writes one table of labelled samples that can be
queried, stored or exported as metrics exposition text.

Layout:

- ``sources``: declared table schemas, dump loading with schema checks, JDBC
  extraction of service tables into dumps.
- ``functions``: column expressions (status codes, labels, address arithmetic).
- ``operators``: reusable DataFrame transforms (live rows, histograms, quota grids,
  project lookup, samples, prefix capacity, hierarchy roll-ups).
- ``plans``: the metric jobs and reports, one module per service.
- ``streaming``: Structured Streaming variants of the counting jobs.
- ``queries``: one ``(spark, dump_dir) -> DataFrame`` entry point per job.

``python -m cloudgauge`` lists and runs the jobs from a shell.
"""

__version__ = "0.1.0"
