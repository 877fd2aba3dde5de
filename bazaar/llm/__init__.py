"""Operators for preparing text corpora: tokens, licences, search, extraction,
fingerprints, deduplication, packing and quality.

Every module has an operator that takes DataFrames and a thin job of
``(spark, base)`` that reads the tables under ``base``.  Operators read only the
columns they name, so extra columns never clash; a null text counts as empty.
"""
