"""fornada: restaurant order analytics on Apache Spark.

A pizzeria chain sells through two ordering platforms. Each platform
exports its orders as files; this package loads those exports, turns them
into one clean order table (valid orders only, first copy per file,
normalised channels and payment methods, local times, surcharges and
commissions), enriches item and add-on lines with size, category and
flavour, and reports daily revenue, average ticket, new customers,
retention and hourly demand.

Layout:

* ``fornada.sources``   - table readers, export scans, lookup tables,
  routing of uploaded objects and warehouse sinks.
* ``fornada.functions`` - column expressions (times, money, codes, weekdays).
* ``fornada.operators`` - DataFrame-in, DataFrame-out building blocks
  (filters, first-copy dedup, lookup joins, aggregations, graph and
  co-occurrence operators).
* ``fornada.plans``     - end-to-end batch jobs and reports.
* ``fornada.streaming`` - Structured Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
