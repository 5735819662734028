"""feedsync: incremental loading and analysis of user, subscription and message feeds on Spark.

The library turns two raw JSON feeds (users with nested subscriptions, and messages)
into three masked, typed tables, detects new and changed rows against a stored copy,
applies those changes to a versioned Parquet store (or a JDBC database), and answers
reporting, audit, graph and streaming questions over the result.

Everything is expressed with Spark DataFrames so that Catalyst plans the work and the
cluster partitions it; Python code runs on executors only where a batch-wise helper is
clearer than any built-in expression.
"""

__version__ = "0.1.0"
