"""Preparation of text corpora for language-model training.

Each module is one operator on a table of texts: packing, quality rules, web archives,
near-duplicate joins, page extraction, language-model scores, benchmark decontamination,
language identification, line, passage and exact de-duplication, short codes for vectors, and
repair of conversations.  ``jobs`` applies them to the tables of a folder.
"""
