"""Operators for preparing language-model training data.

Each module holds one operator: near-duplicate grouping, token output, secret
tagging, source mixing, quality rules, benchmark decontamination, page text,
the quality classifier, chat formatting and language-model scoring.  Operators
take DataFrames and column names; the ``tables`` module applies them to the
landed ``documents``, ``pages`` and ``conversations`` tables.
"""
