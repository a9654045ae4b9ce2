"""Preprocess text in a data lake for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting
operators return only the id and their own output columns. Filtering and redaction operators
preserve the input columns and their order.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
