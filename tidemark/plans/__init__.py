"""Queries and jobs of the catastrophe-bond book, composed from the operators.

Every query function takes ``(spark, tables_dir)`` plus keyword parameters and returns a lazy
DataFrame; ``tables_dir`` is a folder holding one Parquet extract per table.
"""
