"""Propagate findings from original texts to the documents derived from them by removing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from plyhouse.llm.corpus import KEY, row_key


def propagate_findings(
    findings: DataFrame, documents: DataFrame, originals: DataFrame
) -> DataFrame:
    """Re-key ``findings`` from ``originals`` to the ``documents`` derived from them by removing lines.

    A document matches if it has the original's id and all of its lines occur in the original. A shared id alone is
    not enough, and documents with a null id never match. If several originals share an id, only one is considered.
    No text is shuffled.
    """

    def hash_lines(df: DataFrame) -> DataFrame:
        line_hashes = expr(
            "transform(array_remove(split(nvl(string(text), ''), '\\n'), ''), line -> hash(line)) AS lines"
        )
        return df.filter("doc_id IS NOT NULL").select(*row_key(), line_hashes)

    sources = (
        hash_lines(originals)
        .groupBy("id")
        .agg(F.min(struct("variant", "lines")).alias("source"))
    )
    is_derived = (
        "variant <> source.variant AND size(array_except(lines, source.lines)) = 0"
    )
    derived = hash_lines(documents).join(sources, "id").filter(is_derived)
    derived = derived.selectExpr(
        "id", "source.variant", "variant AS own_variant"
    ).distinct()
    return (
        findings.join(derived, KEY)
        .withColumn("variant", col("own_variant"))
        .select(findings.columns)
    )
