"""Preparing text corpora for language-model training, at the scale of the tables they live in.

Every module holds one operator on DataFrames and, where the data folder has the table it is meant for, a
job ``(spark, data_dir) -> DataFrame`` that runs it over the whole table.
"""
