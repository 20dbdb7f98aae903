"""The analytical queries, each a function of DataFrames, with reference SQL beside them
(``*_sql`` modules, DuckDB dialect) used by the tests."""
