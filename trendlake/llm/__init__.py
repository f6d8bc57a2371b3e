"""Preparing text corpora for language-model training: filters, deduplication, formatting.

Each module holds one operator as functions over DataFrames; ``jobs`` applies them to the
corpus tables (``documents``, ``benchmark``, ``labels``, ``conversations``, ``pages``).
"""
