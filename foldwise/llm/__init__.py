"""Preparation of text and embedding corpora: sharding, deduplication, scrubbing, scoring, mixing, tokens.

Every operator takes DataFrames and returns DataFrames.  ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a folder.
"""
