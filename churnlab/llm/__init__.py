"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrames to a DataFrame: quality rules,
near-duplicate and repeated-passage detection, benchmark decontamination,
personal data and secrets, main text of web pages, web archives, chat
formatting and mixing sources.  ``queries`` applies them to stored tables.
"""
