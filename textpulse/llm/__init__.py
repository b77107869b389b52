"""Preparing text corpora for training language models: filtering, deduplication, mixing, tokenising and search.

Nothing else in the library imports this package.

The operators share these rules. They read only the columns that their description names, so other columns may
have any name. They return either columns of their own or, where they filter or repeat rows, the input's columns
unchanged. They work on whole texts of any length, and an empty input gives an empty result.
"""
