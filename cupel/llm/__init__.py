"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its operators follow these conventions:

* A document is a row with ``doc_id`` and ``text``. Null text is treated as empty, and text is
  always processed in full.
* Reporting operators read only their documented input columns and return only their own output
  columns, which avoids name collisions. Operators that filter or rewrite rows preserve the input
  columns.
* Empty input produces an empty result with the usual schema.
* Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
  executor reruns only that executor's tasks.
"""
