"""Preparing text for language-model training: cleaning, deduplication, mixing, formatting.

Each module holds one operator over DataFrames.  Nothing outside this package
imports it.
"""
