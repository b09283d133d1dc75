"""Operators that prepare text corpora for model training.

Each module holds one operator on DataFrames with its own general interface;
``queries`` applies them to whole tables with production settings.
"""
