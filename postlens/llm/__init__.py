"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a data folder.
"""
