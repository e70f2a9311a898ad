"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames: language identification,
near-duplicate joins, repeated-passage removal, URL rules, sharding, token
files, compression rules, vector search, byte-level BPE and source mixing.
"""
