"""A marketing and payments data warehouse on Spark: batch jobs, data marts, streams, reports and models."""

__version__ = "0.1.0"
