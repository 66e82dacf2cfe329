"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains raw Parquet tables: ``raw_calls.parquet`` with the historical data,
``new_calls.parquet`` with the next delivery, ``reviewed_calls.parquet`` with a ``record_status``,
and ``unrated_calls.parquet`` without costs. One outlier report also reads the order lines in
``lineitem.parquet``. Queries that write data use the shared scratch directory; to persist the
result, call the underlying class or function in ``callsieve.plans`` directly.

A ``NAME_SQL`` constant next to a query holds the equivalent DuckDB SQL. The tests compare their results.
"""
