"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) or of embeddings; ``queries`` applies them to whole
tables of a data folder. Operators read only the columns they name, so further
columns never clash with theirs.
"""
