"""Preparation of text corpora for training language models.

Each module holds one operator as a plain function over DataFrames;
``queries`` applies them to whole tables.
"""
