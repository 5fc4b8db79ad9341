"""Predefined queries over a directory of input tables. Each takes (spark, data_dir).

Queries that can be expressed in SQL have a DuckDB reference query in an adjacent constant, written
for clarity rather than scale. The tests compare the Spark and DuckDB results.
"""
