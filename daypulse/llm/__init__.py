"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents, pages or
conversations, and a function of ``(spark, folder)`` that applies it to the
whole table with production parameters.
"""
