"""Preparation of language-model training data: cleaning, de-duplication, scoring, packing.

Every module holds one operator that takes and returns DataFrames.
``queries`` applies each of them to a folder of tables.
"""
