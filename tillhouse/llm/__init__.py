"""Text preprocessing for language model training: extract, filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
process each text in full, treat null text as empty, and store intermediate data under
``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""
