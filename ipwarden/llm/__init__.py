"""Preparation of text corpora for language models, as Spark jobs.

Each module holds one operator that works on DataFrames of any size;
``jobs`` applies them to the tables of a data folder.
"""
