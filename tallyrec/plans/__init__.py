"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables defined in :mod:`tallyrec.sources.tables`. Intermediate output goes to scratch
space. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL that the tests use as a reference.
"""
