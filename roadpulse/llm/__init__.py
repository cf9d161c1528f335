"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of texts; ``queries`` applies
them to the landed tables. Nothing else in the library depends on this
subpackage.
"""
