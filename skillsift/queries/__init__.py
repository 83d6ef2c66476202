"""Predefined queries over a directory of input tables.

Every query is a function `(spark, data_dir) -> DataFrame`. Queries that write data take an optional
`output` directory, which defaults to scratch space. No query modifies `data_dir`. Queries that can
be expressed in SQL have a DuckDB equivalent in `sql/<name>.sql`, and the tests compare the results.
"""
