"""Preparation of text corpora for training language models.

Each module holds one operation on documents, web addresses or vectors; ``jobs``
applies them to the stored tables. Nothing else in the library depends on this
subpackage.
"""
