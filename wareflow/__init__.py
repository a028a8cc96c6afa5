"""wareflow: warehouse ETL jobs, reports and data checks as Spark DataFrame plans.

The package is organised by layer:

* ``sources``   - reading tables, landed JSON payloads, CSV and JDBC; writing tables.
* ``functions`` - ``Column -> Column`` helpers (parsing, rounding, hashing, time).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (joins, windows, upserts, checks).
* ``plans``     - the jobs and reports composed from them (order marts, restaurant
  reports, market rates, countries, data-quality suites).
* ``streaming`` - Structured Streaming loaders with checkpointed, idempotent batches.
"""

__version__ = "0.1.0"
