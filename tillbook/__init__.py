"""Tillbook: retail sales analytics on Apache Spark.

Loads invoice lines, cleans them into a single fact table, and computes revenue, retention, order value,
customer value and product metrics. See the README for the package layout and how to run the jobs.
"""

__version__ = "0.1.0"
