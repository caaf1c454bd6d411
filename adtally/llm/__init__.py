"""Preparing text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own general interface, and a thin job of (spark, tables_dir) over the
corpus tables.  Nothing else in the library imports this package.
"""
