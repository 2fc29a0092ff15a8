"""Preparation of text corpora for training language models.

Each module holds one operator on a ``documents`` DataFrame (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); ``queries`` applies each of them
to a folder of tables.
"""
