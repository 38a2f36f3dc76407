"""Preparing text corpora for training: tokens, packing, copies, quality, languages and secrets.

Every operator takes a DataFrame of documents and returns a DataFrame. The names of
the id and text columns are arguments; other columns are never looked at, so their
names cannot clash. `jobs` applies each operator to a folder's ``documents`` table.
"""
