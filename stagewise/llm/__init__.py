"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames and one job
``job(spark, root) -> DataFrame`` that applies it to a whole table in ``root``.
"""
