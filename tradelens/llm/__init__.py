"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame and the corpus query that
applies it with production parameters to a whole table. Nothing outside this subpackage
imports it.
"""
