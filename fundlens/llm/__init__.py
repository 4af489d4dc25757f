"""Preparing text corpora for training: cleaning, deduplication, search, tokenizing.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a folder.
"""
