"""Prepare a corpus of documents for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge
cases consistently (see ``corpus.deduplicate_by_id``): null text is treated as empty, rows with a
null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, and other columns are ignored
regardless of name. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
