"""Operators for preparing large text corpora for language-model training.

Each module holds one operator on Spark DataFrames and a job function
``(spark, data_dir)`` that applies it to a stored table.  Nothing outside this
subpackage imports it.
"""
