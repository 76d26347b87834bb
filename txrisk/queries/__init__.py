"""Predefined queries over a directory of the standard tables, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, the matching ``*_sql`` module provides the DuckDB equivalent.
Queries that write files use the scratch directory; the jobs in ``txrisk.plans`` take an output location.
"""
