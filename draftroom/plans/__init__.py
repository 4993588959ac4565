"""Football data pipelines, composed from the operators.

Each module lists its predefined queries in QUERIES. A query is a function of `(spark, data_dir)`
that reads a directory of source tables. Queries that write output also take a `target` directory,
which defaults to a new one under the shared directory. The `*_sql` modules contain reference
implementations in DuckDB SQL, and the tests compare the two.
"""
