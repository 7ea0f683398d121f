"""Batch jobs, grouped by subject area.

Each module contains jobs that take DataFrames, tables and topics, and *queries*: functions of
``(spark, data_dir)`` that run a job on the tables in a data directory and return its result.
A ``.sql`` file named after a query is an independent reference implementation used by the tests.
"""
