"""Preparation of text corpora for language-model training: deduplication, filtering, decontamination, tokens, shards.

Every operator takes DataFrames and returns DataFrames. Documents are rows with
an integer ``doc_id`` and a ``text``; other columns are ignored unless an
operator says otherwise.
"""
