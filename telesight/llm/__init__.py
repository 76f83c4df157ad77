"""Preparing text corpora for language-model training: cleaning, deduplication, packing.

Each module holds one operator on DataFrames; ``queries`` applies them to stored
tables.  Nothing outside this subpackage depends on it.
"""
