"""Text preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Each operator is a module of DataFrame transformations, and :mod:`.queries` applies them to a directory
of stored tables. A document table has an integer ``doc_id`` column and a ``text`` column. No other column
names are reserved: an operator either ignores extra columns or passes them through, and overwrites one
only if it outputs a column with the same name.
"""
