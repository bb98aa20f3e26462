"""Predefined queries. Each is a function that takes a Spark session and the directory of the input tables.

Queries run the operators and jobs with the settings in `defaults`. Any data a query persists is written to a new
directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a SQL file of the same
name next to their code.
"""
