"""Preparation of text corpora for language-model training.

Each module holds one operator: a function of DataFrames that takes the
column names it works on, plus a thin query that applies it to the tables of
a folder. Nothing else in the library imports this subpackage.
"""
