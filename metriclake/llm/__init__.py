"""Preparation of text, pages and vectors for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies the operators to whole tables of a folder.
"""
