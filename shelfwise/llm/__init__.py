"""Text preprocessing for language model training: filtering, deduplication and token export.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* each input row is a separate document, even if its ``doc_id`` is null or duplicated;
* metric operators return ``doc_id`` and their output columns, and ignore all other columns;
* filter operators return exactly the input columns, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
