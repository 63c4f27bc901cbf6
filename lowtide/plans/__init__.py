"""Runnable jobs that read a directory of source tables, apply operators and publish tables.

Each job takes ``(spark, source)`` and returns a DataFrame. Jobs that publish also accept a
``workspace``; if it is omitted, they create one in the session's shared directory.
The ``.sql`` file next to a job defines its expected result in DuckDB SQL for the tests.
"""
