"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the source tables described in ``plans.inputs``. Queries that run jobs use
an isolated scratch lake and return the output read back from it. The ``sql`` directory contains
a DuckDB reference implementation of each exact query.
"""
