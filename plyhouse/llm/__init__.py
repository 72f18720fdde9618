"""Text preprocessing for language-model training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as empty. Texts are processed whole, so a task's longest text must fit in memory.
* A null ``doc_id`` sorts as the largest id and remains null in the output.
* Rows with the same ``doc_id`` count as one document, but each is evaluated on its own text and gets its own result.
* Other columns are never read. When they are passed through, an output column overwrites one of the same name.
* Empty input produces empty output.
"""
