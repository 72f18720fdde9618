"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, regardless of name. Null, empty,
very long and duplicate texts and ids are handled as described in ``plyhouse.llm``. Empty input produces
empty output.

Removing boilerplate lines can hide a duplicate or benchmark contamination. If the directory contains a
``documents`` table, the deduplication and decontamination stages therefore also check each modified
document's original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from plyhouse.llm.decontamination import drop_contaminated
from plyhouse.llm.line_templates import drop_template_lines, find_line_templates
from plyhouse.llm.plans import (
    TOXICITY_THRESHOLD,
    packing_layout,
    read_table,
    toxicity_score,
)
from plyhouse.llm.simhash import drop_near_duplicates
from plyhouse.runtime import materialize_result
from plyhouse.sources.filesystem import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Conflicting labels resolve to toxic. If there are no toxic labels, all documents are kept.
    """
    return docs.filter(
        toxicity_score(docs, read_table(spark, sf_dir, "labels")) < TOXICITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines and update ``n_chars`` for modified documents.

    No rows are dropped. The next stage treats documents left with no words as duplicates of each other.
    """
    wrapped_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )
    cleaned_df = drop_template_lines(wrapped_df, find_line_templates(docs))
    document = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(document.n_chars)
        )
    return cleaned_df.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Texts with no words form a single group."""
    return drop_near_duplicates(
        docs,
        shingle_words=3,
        max_distance=2,
        originals=_read_original_documents(spark, sf_dir),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark question, verbatim or with different values."""
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        originals=_read_original_documents(spark, sf_dir),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    A null or empty text contributes only its end token.
    """
    return packing_layout(docs)


def _read_original_documents(spark: SparkSession, sf_dir: str) -> DataFrame | None:
    return (
        read_table(spark, sf_dir, "documents")
        if Folder(spark, sf_dir).has("documents.parquet")
        else None
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared folder and deleted once the next output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
