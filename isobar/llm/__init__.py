"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames, and
ends with the job that applies it to a folder of tables.
"""
