"""Prepare text corpora for training language models.

Nothing else in the library depends on this package. Its document operators share these conventions:

- The input has ``doc_id`` and ``text`` columns. Other columns are passed through, and an output column
  overwrites an input column of the same name.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Identical rows count as one document, and each of them receives that document's result.
- Deduplication identifies documents by ``doc_id``. A row whose id is null, or is shared with different
  content, is never treated as a duplicate or as the original of one.
"""
