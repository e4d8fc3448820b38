"""Corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Documents have an integer ``doc_id`` and a ``text``; web pages have an integer ``page_id``, a ``url`` and ``html``.
Operators read only these columns, so extra columns may have any name, and filters pass them through unchanged. All
operators treat null text as empty, process text without truncation, and return an empty result for empty input.
"""
