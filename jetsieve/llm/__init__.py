"""Corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables. This subpackage depends
on ``jetsieve.core`` and ``jetsieve.functions``, and nothing else in the library depends on it.
"""
