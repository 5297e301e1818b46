"""Preparing a text corpus for training language models.

Each module holds one operator: a function over DataFrames or columns that a
job can call on its own tables, and the query that applies it to the tables
``documents``, ``labels`` or ``embeddings`` of a folder.
"""
