"""Preparation of text corpora for training language models.

Decontamination, URL filtering, line and document deduplication, packing,
web archives, quality rules and classifiers, language-model scores and secret
scans.  Each module holds one operator from DataFrames to a DataFrame;
``queries`` applies them to the tables of a data folder.
"""
