"""cartwheel: retail order analytics, data quality and ingest on Apache Spark.

The library works on six store tables (customers, products, shop_orders,
order_items, reviews and the order_updates status feed).  Every job is a
Spark DataFrame plan: tables are read lazily, filters and projections reach
the Parquet scan, aggregation is partial before each shuffle, and joins that
can meet a hot key are salted (see ``cartwheel.functions.joins``).

Packages:

* ``sources``   - reading the store tables, CSV import/export, versioned table folders
* ``functions`` - shared column expressions (exact rounding, completed orders, cutoffs)
  and skew-aware joins
* ``operators`` - the analyses and data-quality checks, one function per report
* ``plans``     - multi-step jobs: ingest, repair, analytics runs, table generation
* ``streaming`` - Structured Streaming jobs over the order table and status feed
"""

__version__ = "0.1.0"
