"""Ready-made queries. Each is a function of a session and a folder of input tables, and covers the whole tables.

A query that stands for a job runs that job against a new store in the session's shared scratch space. The ``.sql``
files beside the modules state the same results in DuckDB's SQL, as an independent check.
"""
