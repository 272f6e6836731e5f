"""Operators that prepare text corpora for language-model training.

Each module holds one operator working on a `documents` table (doc_id, text,
lang, source, ...) or a `pages` table; `jobs` applies them with production
parameters to a folder of tables.
"""
