"""Prepare a text corpus for language-model training: filter, deduplicate, mix and tokenize.

All operators follow these conventions, and each module adds its own.

* A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only
  the columns they specify, so other columns may have any name, and filters pass them through.
* A report has one row per input row. Both IDs and entire rows may be null or duplicated.
* Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
* Documents are processed whole. A task holds a few megabytes of text at a time, or one larger
  document.
* An empty corpus produces an empty result with the usual schema.
* Ties are broken deterministically by content, never by row order or partitioning.
"""
