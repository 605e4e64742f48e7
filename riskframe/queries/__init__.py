"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries write to a scratch directory that lasts for the lifetime of the application; use the jobs in
``riskframe.plans`` and ``riskframe.streaming`` for durable outputs. Queries expressible in plain
SQL are defined alongside a DuckDB reference query, and the tests compare their results.
"""
