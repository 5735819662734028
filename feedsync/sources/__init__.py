"""Where data comes from and goes to: table folders, feed files and endpoints, raw
pages, the versioned Parquet store and relational databases."""
