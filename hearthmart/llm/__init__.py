"""Preparation of text corpora and embeddings for model training.

Each module holds one operator that works on plain DataFrames; ``queries`` applies them to the
tables of a folder.
"""
