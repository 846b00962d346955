"""Corpus preparation for language model training: filtering, deduplication, scanning, tokenization and search.

Document operators read the ``doc_id`` (integer) and ``text`` columns and treat null text as empty. Unless documented
otherwise, they return one row per input row and are unaffected by other input columns, regardless of their names.
Text is never truncated, and empty input produces empty output.
"""
