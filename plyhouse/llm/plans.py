"""Text processing jobs with production settings, each callable as ``job(spark, folder)``.

The folder contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
    zip_with,
)

from plyhouse.errors import PlyhouseError
from plyhouse.llm.decontamination import find_contamination
from plyhouse.llm.host_quality import evaluate_quality
from plyhouse.llm.line_templates import drop_template_lines, find_line_templates
from plyhouse.llm.packing import pack_pieces
from plyhouse.llm.simhash import near_duplicate_groups
from plyhouse.llm.substring_dedup import remove_repeated_words
from plyhouse.llm.suffix_dedup import remove_repeated_bytes
from plyhouse.llm.token_alignment import align_tokenizers
from plyhouse.llm.token_counts import count_tokens
from plyhouse.llm.token_files import read_token_files, write_token_files
from plyhouse.llm.token_pieces import token_pieces
from plyhouse.llm.toxicity import fit_toxicity
from plyhouse.llm.url_filter import apply_url_rules
from plyhouse.llm.whitening import fit_whitening, is_valid_vector
from plyhouse.runtime import literal_table, scratch_folder, temporary_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_template_lines(documents, find_line_templates(documents))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document removal statistics."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "removed_spans",
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics with its document-level and source-level verdicts."""
    return evaluate_quality(read_table(spark, folder, "documents")).documents


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4096-token context window."""
    return count_tokens(
        read_table(spark, folder, "documents"),
        _tokenizer(tokenizer_dir, COUNTING_TOKENIZER),
        4096,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark questions and report the matched items and their positions."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(documents, read_table(spark, folder, "benchmark")).drop(
        "text"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and return per-document removal statistics."""
    return remove_repeated_words(
        read_table(spark, folder, "documents"), window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
        "removed_spans",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, folder, "documents")
    score = toxicity_score(documents, read_table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, folder, "documents"), tokenizer_dir)


def token_files(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write documents to binary token id files, then read them back and return each document's position and checksum."""
    target = target or scratch_folder(spark, "tokens")
    tokenizer_path = _tokenizer(tokenizer_dir, PACKING_TOKENIZER)
    write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_path, end_id=1
    )
    stored = read_token_files(spark, target)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, components: int = 4
) -> DataFrame:
    """Whiten the valid embeddings and return one row per embedding and leading component.

    Entries are first quantised by rounding down to multiples of 1/256, and the quantised vectors are deduplicated for
    fitting. ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    vectors = read_table(spark, folder, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = vectors.selectExpr(
        "vec_id", "transform(embedding, entry -> floor(256 * double(entry))) AS steps"
    )
    with temporary_table(vectors.select("steps").distinct()) as distinct_vectors:
        whitening = fit_whitening(distinct_vectors, "steps", components)
        identity_error = whitening.identity_error(distinct_vectors, "steps")

    n = lit(whitening.count).cast("bigint")
    sums = lit(whitening.sums).try_cast("array<bigint>")
    diffs = zip_with(
        "steps",
        sums,
        lambda x, total: try_subtract(try_multiply(n, zeroifnull(x)), total),
    )
    deviation = aggregate(
        diffs, expr("0L"), lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    whitened = whitening.transform(vectors, "steps").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained), "place").alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def token_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how frequent its token pairs are in the corpus."""
    tokenizer_paths = (
        _tokenizer(tokenizer_dir, name) for name in (BYTE_TOKENIZER, COUNTING_TOKENIZER)
    )

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    alignment = align_tokenizers(
        read_table(spark, folder, "documents"), *tokenizer_paths, keep=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train on the documents' non-holdout labels and return the score column. Labels of 0 only inform the class prior."""
    train_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .filter(~held_out())
    )
    return fit_toxicity(
        documents, train_labels.filter("toxic"), prior=train_labels
    ).score(documents.sparkSession)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack token chunks into sequences, replacing their token ids with a checksum to avoid shuffling the ids."""
    chunks = token_pieces(
        documents,
        _tokenizer(tokenizer_dir, PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        end_id=0,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _tokenizer(folder: str | None, name: str) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise PlyhouseError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)
