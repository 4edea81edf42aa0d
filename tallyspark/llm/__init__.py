"""Operators for preparing language-model training data.

Each module holds one operator as functions of DataFrames, and the ``*_job(spark,
data_dir)`` function that applies it to a folder of tables.
"""
