"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames. ``queries`` binds them to the
tables under one folder. ``corpus_pipeline.py`` at the top of the repository
chains five of them.
"""
