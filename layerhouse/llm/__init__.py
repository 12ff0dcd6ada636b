"""Operators that prepare large text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables and derives compact results.
"""
