"""Operators that prepare large text corpora for language-model training.

Each module holds one operator, which takes DataFrames and returns a
DataFrame. ``queries`` applies them to the tables of one folder.
"""
