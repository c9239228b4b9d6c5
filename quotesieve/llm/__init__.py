"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* null text is treated as an empty string;
* long texts are not split: each is processed by a single task, which needs up to 30 times its size in memory;
* rows with a null id are dropped;
* rows are deduplicated by id, keeping the lexicographically greatest text;
* empty input produces an empty result with the usual schema;
* extra columns, whatever their names and values, are ignored, or passed through by operators that return documents.

Token ids are stored as binary values of little-endian uint32, the layout that training frameworks memory-map.
Multi-stage operators run eagerly and write their intermediate results under ``spark.checkpoint.dir``.
"""
