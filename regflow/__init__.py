"""Register analytics on PySpark.

Turns monthly extracts of a business register into analytical tables:
by-name loading of delivery files, a typed staging relation, an incremental
monthly fact table, a municipality mart, data-quality checks, volume
monitoring and audited erasure of personal data. Every job is a DataFrame
plan that Spark partitions and shuffles; nothing is gathered on the driver.
"""

__all__ = ["functions", "operators", "sources", "streaming", "register", "plans"]
