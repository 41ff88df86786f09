"""Corpus preprocessing for language-model training: filtering, deduplication and packing.

Each operator is a DataFrame transformation; :mod:`rollbook.llm.jobs` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""
