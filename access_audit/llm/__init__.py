"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes and returns Spark DataFrames:
page filtering, near-duplicate removal, toxicity and language prediction,
line and passage deduplication, fingerprints, packing of token ids,
SentencePiece encoding and benchmark decontamination. ``jobs`` applies them
to stored tables. No other part of the library uses this subpackage.
"""
