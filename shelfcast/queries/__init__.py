"""Standalone queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query reads the raw tables and writes intermediate results to scratch space, so it needs no
setup. To share a stored panel or model between steps, use :mod:`shelfcast.plans`.

Each module has a companion ``_sql`` module with reference implementations in plain DuckDB SQL,
where possible. The tests compare the results of the two.
"""
