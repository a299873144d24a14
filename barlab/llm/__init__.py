"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared
with each other, an integer ``doc_id``. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row produces one output row: duplicates are preserved and empty input gives empty output.
- Other columns pass through, including nulls. Output columns replace input columns of the same name.

Intermediate results are written under ``spark.checkpoint.dir`` so they survive executor loss.
"""
