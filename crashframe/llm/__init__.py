"""Preparation of text corpora for language model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
:mod:`crashframe.llm.queries` applies them to tables stored as Parquet.
"""
