"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame with a
text column) and a report function of (session, folder) that applies it to a
landed table.
"""
