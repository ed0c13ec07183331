"""Preparing text corpora for language-model training: filtering, deduplication, mixing, encoding.

Each module holds one operator, which takes DataFrames; ``queries`` applies them to the
``documents`` and ``embeddings`` tables of a data folder with production settings.
"""
