"""Preparation of training text: tokens, near copies, quality, packing, personal data, web pages and archives.

Operators take DataFrames with the id and text columns named in their arguments
and never read other columns of the input, so extra columns cannot clash with
theirs.  ``jobs`` applies them to tables stored as Parquet.
"""
