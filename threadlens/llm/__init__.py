"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages;
``jobs`` applies them to the tables of a folder.
"""
