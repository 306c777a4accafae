"""strata: metadata-driven ingestion of landing files into checked and refined tables on Spark.

Raw CSV and JSON-lines feeds are typed by declared schemas with rescued data and file lineage,
checked by data-quality rules that warn, drop, fail or quarantine, projected and filtered by SQL,
and change-captured into current-state (SCD1) and version-history (SCD2) tables.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
