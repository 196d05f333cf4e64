"""Preparation of large text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames:
quality scoring, language identification, near-duplicate grouping of texts
and of vectors, benchmark decontamination, licence recognition, sequence
packing, token-id files, web archives and sharding.
"""
