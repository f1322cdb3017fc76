"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors;
`jobs` applies the operators to the tables of a data folder.
"""
