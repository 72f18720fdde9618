"""Score toxicity with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The features are terms that are significantly overrepresented in confirmed toxic examples relative to the corpus.
Excluding all other terms prevents noisy weights from accumulating over a long, benign document. Prefixes of longer
words (stems) are also used as terms, which pools evidence across word forms that are individually too rare.

Model size is bounded regardless of vocabulary size: the selected terms are stored in a Bloom filter, and feature
hashing maps them to a fixed number of weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    log,
    size,
    xxhash64,
)

from plyhouse.llm import arrays
from plyhouse.llm.bloom import BloomFilter, bloom_filter
from plyhouse.llm.corpus import (
    MAX_ID,
    document_id,
    map_texts,
    cache_per_worker,
    text_bytes,
    rebatch_by_text_size,
)
from plyhouse.llm.near_copies import select_representatives
from plyhouse.llm.pu_learning import SparseExamples, fit_non_negative_pu, sigmoid
from plyhouse.llm.words import TermReader
from plyhouse.runtime import materialize_with_metrics, temporary_table

# A term id is the high bits of the term's hash. The low bits of the 64-bit sort key hold the row index in the batch.
_ROW_BITS = 16
_PRIOR_EPSILON = 1e-6
_STEM_CHARACTERS = 5
_NUM_FEATURES = 1 << 20

# Priority ranks for choosing the representative of a near-duplicate cluster.
_CONFIRMED, _CHECKED = range(2)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected ``terms``. ``weights`` holds the hashed feature weights, then the bias."""

    terms: BloomFilter
    term_count: int
    weights: np.ndarray

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return a toxicity score from 0 to 1, computed from each row's full text alone, without a shuffle.

        Null and empty texts get the same score as any text that contains none of the model's terms.
        """
        get_reader = cache_per_worker(spark, TermReader)
        get_model = cache_per_worker(spark, lambda: self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            examples = (
                _TermCounts.of(get_reader(), batch["text"]).examples(get_model().terms)
                for batch in batches
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [[], *(rows.logits(get_model().weights) for rows in examples)]
                    )
                )
            )

        return toxicity(text_bytes(text))


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float | DataFrame,
    max_examples: int = 50_000,
    max_cells: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model with documents whose ``doc_id`` is in ``confirmed`` as positives and all documents as unlabelled.

    A near-duplicate cluster counts as one document throughout, and is confirmed if any member is. ``prior`` is the
    toxic fraction after deduplication, or a DataFrame of all reviewed ``doc_id`` values from which to estimate it.

    Terms are counted over all documents, and each significant term gets a weight. The weights are fitted on at most
    ``max_examples`` confirmed and ``max_examples`` unlabelled documents, sampled by id hash. Each sample is
    truncated once its documents reach a total of ``max_cells`` non-zero feature entries.

    Null ids are never sampled, and rows with the same id form one example. An id in ``confirmed`` is positive no
    matter how often it is listed or reviewed. Other columns of all inputs are ignored. With no confirmed examples,
    every text scores approximately zero.
    """
    get_reader = cache_per_worker(documents.sparkSession, TermReader)
    ranks_df = confirmed.select(document_id(), lit(_CONFIRMED).alias("rank"))
    if isinstance(prior, DataFrame):
        ranks_df = ranks_df.union(prior.select(document_id(), lit(_CHECKED)))
    deduplicated = select_representatives(documents, ranks_df)
    ranked_df = deduplicated.ranks.filter(col("id") != MAX_ID).distinct()
    is_confirmed = col("rank") == _CONFIRMED
    if isinstance(prior, DataFrame):
        prior = (
            ranked_df.filter(col("rank") <= _CHECKED)
            .agg(avg(is_confirmed.cast("int")))
            .first()[0]
        )

    def sample_documents(ids_df: DataFrame) -> DataFrame:
        ids_df = ids_df.select("id").orderBy(xxhash64("id")).limit(max_examples)
        return deduplicated.texts.join(broadcast(ids_df), "id", "left_semi").selectExpr(
            "id AS doc_id", "text"
        )

    toxic_df, toxic_count = materialize_with_metrics(
        sample_documents(ranked_df.filter(is_confirmed)), count("*")
    )
    prior = min(max(prior if toxic_count else 0, _PRIOR_EPSILON), 1 - _PRIOR_EPSILON)
    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    terms, term_count = _select_significant_terms(
        toxic_df, deduplicated.texts, get_reader
    )
    if not toxic_count:
        weights[-1] = np.log(prior)
        return ToxicityModel(terms, term_count, weights)
    get_terms = cache_per_worker(documents.sparkSession, lambda: terms)
    samples = [
        _collect_examples(df, get_reader, get_terms, max_cells)
        for df in (toxic_df, sample_documents(ranked_df))
    ]
    # Features absent from both samples keep a zero weight, so fit only the active ones.
    active_features = np.union1d(*(sample.features for sample in samples))
    positives, unlabelled = (
        replace(sample, features=np.searchsorted(active_features, sample.features))
        for sample in samples
    )
    weights[np.r_[active_features, -1]] = fit_non_negative_pu(
        positives, unlabelled, len(active_features), prior
    )
    return ToxicityModel(terms, term_count, weights)


def _select_significant_terms(
    toxic: DataFrame, texts: DataFrame, get_reader
) -> tuple[BloomFilter, int]:
    """Select the terms overrepresented in the toxic texts, using a binomial likelihood-ratio test.

    The threshold grows with the number of candidates but allows a few false positives: training gives those little
    weight, whereas it cannot recover an excluded term.
    """
    candidates_df, candidate_count = materialize_with_metrics(
        _count_document_frequencies(toxic, get_reader)
        .toDF("term", "hits")
        .filter("hits > 1"),
        count("*"),
    )
    if not candidate_count:
        return BloomFilter(np.zeros(1, np.uint64)), 0
    frequencies_df = _count_document_frequencies(
        texts, get_reader, bloom_filter(candidates_df, "term", candidate_count)
    ).toDF("term", "trials")
    hits, trials = col("hits"), col("trials")
    counts_df, total_hits, total_trials = materialize_with_metrics(
        candidates_df.join(frequencies_df, "term"), F.sum(hits), F.sum(trials)
    )
    hit_rate = least(hits / trials, lit(1 - 1e-9))
    base_rate = min(total_hits / total_trials, 1 - 1e-9)
    log_likelihood_ratio = hits * log(hit_rate / base_rate) + (trials - hits) * log(
        (1 - hit_rate) / (1 - base_rate)
    )
    significant_df = counts_df.filter(
        (hit_rate > base_rate) & (2 * log_likelihood_ratio > log(lit(candidate_count)))
    )
    term_count = significant_df.count()
    return BloomFilter.of(significant_df, "term", term_count), term_count


def _count_document_frequencies(
    texts: DataFrame,
    get_reader,
    term_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return the document frequency of each term, optionally restricted by ``term_filter``."""

    def count_batch(batch: pa.RecordBatch) -> Sequence:
        terms = _TermCounts.of(get_reader(), batch["text"]).terms
        run_starts = np.flatnonzero(arrays.changes(terms))
        terms, frequencies = _hash_terms(terms[run_starts]), np.diff(
            run_starts, append=len(terms)
        )
        selection = term_filter(terms.view(np.uint64)) if term_filter else slice(None)
        return terms[selection], frequencies[selection]

    return (
        map_texts(texts.select("text"), count_batch, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
    )


def _hash_terms(terms: np.ndarray) -> np.ndarray:
    """Hash term ids bijectively over the full 64-bit range, as the Bloom filter requires."""
    return arrays.mix64(terms.view(np.uint64)).view(np.int64)


def _collect_examples(
    texts: DataFrame, get_reader, get_terms: Callable[[], BloomFilter], max_cells: int
) -> SparseExamples:
    def extract_features(batch: pa.RecordBatch) -> Sequence:
        examples = _TermCounts.of(get_reader(), batch["text"]).examples(get_terms())
        order = np.argsort(examples.rows, kind="stable")
        cells = pa.StructArray.from_arrays(
            [examples.features[order], examples.values[order]], ["feature", "value"]
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(examples.rows, minlength=examples.count)
        )
        return batch["doc_id"], pa.ListArray.from_arrays(offsets, cells)

    features_df = map_texts(
        texts,
        extract_features,
        "doc_id bigint, cells array<struct<feature: int, value: float>>",
    )
    features_df = features_df.groupBy(xxhash64("doc_id").alias("ticket")).agg(
        F.max("cells").alias("cells")
    )
    with temporary_table(features_df) as examples_df:
        sizes = examples_df.select("ticket", size("cells")).toArrow().sort_by("ticket")
        hash_cutoff = sizes["ticket"][
            next(arrays.batch_slices(sizes.column(1).to_numpy(), max_cells)).stop - 1
        ].as_py()
        cells = (
            examples_df.filter(col("ticket") <= hash_cutoff)
            .toArrow()
            .sort_by("ticket")["cells"]
            .combine_chunks()
        )
    features, values = (field.to_numpy() for field in cells.flatten().flatten())
    return SparseExamples(
        pc.list_parent_indices(cells).to_numpy(), features, values, len(cells)
    )


@dataclass(frozen=True)
class _TermCounts:
    """Per-document term and stem frequencies, sorted by term id, and each document's length in terms."""

    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, reader: TermReader, texts: pa.Array) -> _TermCounts:
        terms = reader.read(texts.to_pylist())
        rows, (stemmed, stems) = arrays.parent_indices(terms.offsets), terms.stems(
            _STEM_CHARACTERS
        )
        hashes = np.concatenate([terms.hashes, stems])
        rows = np.concatenate([rows, rows[stemmed]])
        keys = np.sort((hashes >> (_ROW_BITS + 1) << _ROW_BITS).view(np.int64) | rows)
        run_starts = np.flatnonzero(arrays.changes(keys))
        counts = np.diff(run_starts, append=len(keys))
        return cls(
            *np.divmod(keys[run_starts], 1 << _ROW_BITS), counts, np.diff(terms.offsets)
        )

    def examples(self, selected_terms: BloomFilter) -> SparseExamples:
        """Build sparse features for the selected terms, with sublinear term frequency and mild length normalisation."""
        run_starts = np.flatnonzero(arrays.changes(self.terms))
        terms = _hash_terms(self.terms[run_starts])
        run_lengths = np.diff(run_starts, append=len(self.terms))
        matched = np.flatnonzero(selected_terms.may_contain(terms.view(np.uint64)))
        cells = arrays.concat_ranges(run_starts[matched], run_lengths[matched])
        values = (
            np.log2(1 + self.counts[cells])
            * (1 + self.lengths[self.rows[cells]] / 100) ** -0.25
        )
        return SparseExamples(
            self.rows[cells],
            self.terms[cells] % _NUM_FEATURES,
            values.astype(np.float32),
            len(self.lengths),
        )
