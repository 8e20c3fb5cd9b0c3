"""Corpus preparation for language model training: filtering, deduplication, scanning, mixing and output.

Every operator takes a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless
documented otherwise:

- null text is treated as empty, and long text is never truncated;
- null and duplicate ``doc_id`` values are allowed, and every input row produces an output row;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of name, and operators that return documents pass them through unchanged.
"""
