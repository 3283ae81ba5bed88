"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
