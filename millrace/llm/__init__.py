"""Operators that prepare text collections for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
plus a job of ``(spark, source_dir)`` that applies it to stored tables.
"""
