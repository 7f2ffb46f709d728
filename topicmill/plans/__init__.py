"""Predefined queries over a folder of input tables; see ``topicmill.sources.tables``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Intermediate data is written to the
session's scratch space. Each module has a companion ``<module>_sql`` that computes the same results
in DuckDB SQL, which the tests use as an independent reference implementation.
"""
