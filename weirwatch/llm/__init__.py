"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library imports
this package, so it can be omitted from an installation.
"""
