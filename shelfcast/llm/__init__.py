"""Text corpus preprocessing for language model training.

Filtering: ``language``, ``quality`` and ``url_filter``. Deduplication: ``exact_dedup`` and
``jaccard``. Tokenization: ``token_counts``, ``token_files``, ``sentence_pieces`` and ``packing``.
Vector search: ``search``. ``queries`` applies each of these to the tables in a data directory;
the remaining modules are helpers.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator states otherwise,
null text is treated as empty, every row is a document even if its id is null or duplicated, empty
input produces empty output, and added columns overwrite existing columns with the same name.
"""
