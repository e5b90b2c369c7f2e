"""Batch jobs.

Every job takes a session and ``data`` (see ``tillwire.sources.tables``) and returns a DataFrame.
Jobs that write files also take ``output_dir`` (see ``tillwire.sources.workspace``). The
``*_sql`` modules provide equivalent DuckDB SQL queries, and the tests compare the results.
"""
