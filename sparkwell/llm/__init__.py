"""Preparation of text corpora for language-model training.

Each module is one operator over a DataFrame of documents, pages or
conversations; ``queries`` applies them to the tables of a data folder.
"""
