"""Prepare a text corpus for language-model training: archive, filter, deduplicate, tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of pages with
a ``page_id``, a ``url`` and an ``html``. Nothing else in the library imports this package.
"""
