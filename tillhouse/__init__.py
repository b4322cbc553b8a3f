"""A retail sales warehouse on Apache Spark: staging, star schema, audits, reports and models."""

__version__ = "0.1.0"
