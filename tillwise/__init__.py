"""Retail analytics on Spark.

Normalises raw grocery exports, segments customers by recency, frequency and
monetary value, mines frequent itemsets and association rules ranked by profit,
and extracts point-of-sale tables. Every job is a DataFrame function, so
Catalyst plans it and the work runs on the cluster.
"""

__version__ = "0.1.0"
