"""Operators for preparing text corpora to train language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of one folder (``documents``, ``labels``, ``embeddings``).
The rest of the library does not depend on this package.
"""
