"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, pages or
conversations; ``jobs`` applies them to a folder of Parquet tables.
"""
