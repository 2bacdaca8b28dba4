"""tidemark: an incremental warehouse loader and star-schema builder on Apache Spark.

Layers:

* ``tidemark.functions`` - column expressions (text cleanup, keys, dates).
* ``tidemark.operators`` - DataFrame operators (dedup, upsert, joins, marks).
* ``tidemark.sources``   - source tables, declared schemas, JDBC pulls, writes.
* ``tidemark.plans``     - the shop model, loads, layer refreshes and reports.
* ``tidemark.streaming`` - Structured Streaming ingestion into bronze.
"""

__version__ = "0.1.0"
