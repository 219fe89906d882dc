"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``lang``,
``source``) and returns a DataFrame.  They read only the columns they name, so
further columns never clash with their own; a null text counts as an empty one.
"""
