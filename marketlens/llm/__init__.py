"""Preparation of language-model training data: filtering, deduplication, packing and search.

Every module holds one operator with a general interface on DataFrames, and a
function of ``(spark, source_dir)`` that applies it to a whole source table.
"""
