"""storeroom: PySpark batch and streaming jobs for a retail back office.

The package turns staged sale and product loads into dated snapshots of
cancelled orders, builds nested per-customer order documents and delivers
them to a search index as bulk NDJSON, migrates the study index to a new
mapping behind stable views, and plans the archiving and purging of aged
landing files.  Every job is a composition of DataFrame operators, so
Catalyst and AQE choose the physical plan.

Layout:

- ``sources``   reading tables, catalog partitions, versioned tables, NDJSON delivery
- ``functions`` column expressions (day keys, document ids, JSON documents, receipts)
- ``operators`` reusable DataFrame → DataFrame operators (latest version per key,
  nesting, batching, ranking, upsert)
- ``plans``     the business jobs, composed from the operators
- ``streaming`` incremental versions of the jobs on Structured Streaming
- ``jobs``      ready-made entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
