"""Cluster job-accounting reports on Spark.

The library turns a scheduler's job-accounting feed and four hand-kept lookup
tables (accounts, people, departments, colleges) into CPU-hour usage reports,
directories and per-user job listings, all as Spark DataFrames, plus the text
exports that deliver them as titled CSV files.
"""

__all__ = ["schemas"]
