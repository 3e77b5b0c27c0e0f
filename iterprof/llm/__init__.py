"""Preparing text corpora for language-model training on Spark.

Each module holds one operator (a function from DataFrames to a DataFrame)
and, below it, the job that applies it to a table folder.  Nothing else in
the library imports this package.
"""
