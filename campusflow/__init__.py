"""campusflow: student-administration analytics on Apache Spark.

Reports, metrics, roster joins, validated intake batches, calendar
scheduling, FAQ matching, file manifests, message outboxes and access-log
rate limiting, all expressed as Spark DataFrame plans over Parquet tables.
"""

__version__ = "0.1.0"
