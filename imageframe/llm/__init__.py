"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and whatever else it carries): token counts, near-duplicate classes, token
files, pseudonyms for personal data, quality rules, benchmark overlap,
language-model scores, repeated passages, byte-pair encoding, toxicity and
ranked search.  ``inner_products`` and ``centroids`` work on their embeddings.
``jobs`` applies them to the tables of a folder.
"""
