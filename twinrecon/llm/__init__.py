"""Preparing text and vectors for training language models, as Spark jobs.

Each module holds one operator; ``queries`` applies them to the standard tables.
Operators take a DataFrame and the names of the columns they read, and return
either one row per input row (identifier and results) or the input's own columns
with rows or texts changed, so further columns of the input never clash with results.
"""
