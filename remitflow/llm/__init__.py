"""Operators that prepare text corpora for language-model training.

Each module is one operator over a table of documents. ``queries`` applies them
to a folder of tables and returns compact per-document results.
"""
