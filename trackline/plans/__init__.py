"""Jobs: each reads named tables from a folder and returns its result as a DataFrame.

Every module also carries, as top-level constants, SQL that states the same
result over the same tables registered as views under their names. The test
suite runs that SQL in DuckDB and compares.
"""
