"""quarry: data mining on Spark tables.

Reads and writes tables (files and JDBC), fills gaps, turns mixed columns
into feature vectors or baskets, mines frequent itemsets and association
rules, trains and evaluates classifiers, and clusters with a k-means that
assigns by Euclidean, Manhattan or Chebyshev distance. Everything is a
DataFrame operation or a ``pyspark.ml`` stage, so it runs unchanged from a
laptop to a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
