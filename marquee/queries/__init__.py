"""Predefined queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

They run the library's operators and jobs with fixed settings. Jobs write to a new folder under
`spark.checkpoint.dir` and return the output read back from it. Each module has a companion
`<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
