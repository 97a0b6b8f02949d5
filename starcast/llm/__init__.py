"""Operators for preparing the text of a language-model training corpus.

Every operator takes a DataFrame with an id column and a text column and
returns a DataFrame. Text work runs in Arrow batches of whole texts; only
small keys and counts are shuffled.
"""
