"""End-to-end jobs. Each takes a ``Market`` and a ``Store``, writes its tables and returns the main one as stored.

Jobs are idempotent: a rerun overwrites only the rows in the job's scope.
"""
