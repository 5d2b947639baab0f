"""Preparation of text corpora for language-model training.

Operators over tables of documents, web pages and conversations; each module holds one.
``queries`` applies them to the tables of a folder with their default parameters.
"""
