"""Operators for preparing language-model training data from large corpora.

Every operator takes and returns DataFrames, works on whole texts and keeps
whole results.  ``queries`` applies each of them to the stored tables.
"""
