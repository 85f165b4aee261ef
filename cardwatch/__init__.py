"""cardwatch: card-payment fraud detection and transaction analytics on Apache Spark.

The package validates payment messages landed from a broker, scores every
payment against its customer's history with five fraud rules (optionally
blended with an isolation-forest anomaly score), maintains bronze, silver and
gold tables, and reports on data quality and service levels.

Layout:

* ``sources``   -- declared table schemas, readers and sinks (files, topics, JDBC).
* ``functions`` -- reusable column expressions (JSON field decoding, geo, rounding).
* ``operators`` -- DataFrame -> DataFrame building blocks (validation, history,
  rules, warehouse, quality, reports, monitoring, anomaly model).
* ``plans``     -- whole jobs that read a data folder, compose operators and write.
* ``streaming`` -- Structured Streaming versions of ingestion and scoring.
"""

__version__ = "0.1.0"
