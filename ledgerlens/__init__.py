"""Payments and billing analytics on Spark.

Exported billing objects (charges, ledger transactions, customers, subscriptions,
invoices, payment intents and methods, products and prices) are read as typed
DataFrames, loaded into a Parquet store and reported on: processing-fee profiles in
exact decimal arithmetic, newest-first listings, data-quality checks, approximate
sketches, saved views and ad-hoc Spark SQL.

Layout:

* ``sources``   - declared table schemas, readers, JSON export conformance
* ``functions`` - column expressions: money, time buckets, card origin, JSON fields
* ``operators`` - reusable DataFrame operators: dedup, top-k, charge matching, frequent values
* ``plans``     - the reports, listings and checks, as DataFrame-in/DataFrame-out
* ``store``     - backfill, resync, rebuild and the run log over a Parquet store
* ``streaming`` - Structured Streaming versions of the upsert and report jobs
* ``catalog``   - every named query as a function of (spark, root)
"""

__version__ = "0.1.0"
