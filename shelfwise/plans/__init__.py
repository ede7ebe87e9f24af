"""Named queries: each takes a SparkSession and a directory of Parquet extracts and returns a DataFrame.

Queries that run a job use a new store in the shared checkpoint directory and return the job's output,
so the extracts are never modified. Where a query can be expressed in plain SQL, ``sql/<query>.sql``
provides a DuckDB reference implementation that the tests compare it against.
"""
