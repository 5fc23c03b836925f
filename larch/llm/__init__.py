"""Preparation of text corpora for training language models.

Each module holds one operator with a general DataFrame interface and one job
that applies it to a stored table. Nothing outside this package imports it.
"""
