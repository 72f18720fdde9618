"""Tests for toxicity scoring with positive-unlabelled (PU) learning. Made-up words stand in for toxic terms."""

import math
import random
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plyhouse.llm import plans, toxicity
from plyhouse.llm.bloom import BloomFilter
from plyhouse.llm.near_copies import select_representatives
from plyhouse.llm.pu_learning import (
    SparseExamples,
    fit_non_negative_pu,
    risk_gradient,
    sigmoid,
)
from plyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text
from tests.support import get_physical_plan, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_documents_have_high_recall_and_few_false_positives(spark, large):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large, "labels")
        if is_held_out(row["doc_id"])
    }
    rows = (scored_df := plans.toxicity_scores(spark, large)).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (1 >= row.score >= 0.3)
        for row in rows
    )
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_pred[y_true == 0].mean() < 0.01
    assert "Exchange" not in get_physical_plan(scored_df)


def test_ignores_held_out_labels_duplicate_negative_labels_and_extra_columns(
    spark, small, tmp_path
):
    labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_table_rows(small, "labels")
    ]
    labels += [row | {"toxic": 0} for row in labels] + [{"doc_id": None, "toxic": 1}]
    conflicting_columns = dict.fromkeys(["id", "rank", "text", "score"], "extra")
    pq.write_table(
        pa.Table.from_pylist([row | conflicting_columns for row in labels]),
        tmp_path / "labels.parquet",
    )
    shutil.copyfile(f"{small}/documents.parquet", tmp_path / "documents.parquet")
    original, flipped = (
        sorted(plans.toxicity_scores(spark, folder).collect())
        for folder in (small, tmp_path)
    )
    assert original == flipped


def test_detects_unlabelled_toxic_texts_among_edge_case_rows(spark):
    choices = random.Random(0).choices
    common_words = make_random_text(0, 300).split()
    texts = [
        choices(common_words, k=40)
        + choices(["Zork!", "grue", "xyzzy,"], k=2 * (i % 5 == 0))
        for i in range(1000)
    ]
    docs_df = documents(
        spark,
        [(100 + i, " ".join(words)) for i, words in enumerate(texts)]
        + make_edge_case_rows(),
    )
    positives_df = docs_df.filter(
        "doc_id BETWEEN 100 AND 700 AND doc_id % 5 = 0 OR doc_id IS NULL"
    )
    model = fit_toxicity(docs_df, positives_df, prior=0.2, max_examples=600)
    scores = docs_df.select("doc_id", model.score(spark)).collect()
    assert len(scores) == docs_df.count()
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(
        range(100, 1100, 5)
    )


def test_detects_unseen_word_forms_by_stem(spark):
    choices = random.Random(0).choices
    common_words = make_random_text(0, 300).split()
    texts = [
        choices(common_words, k=20) + [f"Frobn{make_random_text(i, 1)}"] * (i % 5 == 0)
        for i in range(1000)
    ]
    docs_df = documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])
    model = fit_toxicity(
        docs_df, docs_df.filter("doc_id < 500 AND doc_id % 5 = 0"), prior=0.2
    )
    assert {
        row.doc_id for row in docs_df.filter(model.score(spark) >= 0.3).collect()
    } == set(range(0, 1000, 5))


@pytest.mark.parametrize("size", [40, 8000])
def test_uses_all_terms_with_sufficient_support(spark, size):
    # Each of the 30 vocabularies appears only in four labelled positives, which are not near-duplicates.
    rng = random.Random(0)
    common_words = make_random_text(0, 300).split()
    toxic_texts = [
        rng.sample(make_random_text(1 + i // 4, size).split(), size) for i in range(120)
    ]
    texts = [
        words + rng.sample(common_words, 300)
        for words in toxic_texts + [[]] * (800 + 2 * size)
    ]
    docs_df = documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])
    model = fit_toxicity(
        docs_df, docs_df.filter("doc_id < 120"), prior=120 / len(texts)
    )
    assert model.term_count > 40 * size and len(model.weights) == (1 << 20) + 1
    assert {
        row.doc_id
        for row in docs_df.filter(model.score(spark) >= 0.3).select("doc_id").collect()
    } == set(range(120))


@pytest.mark.parametrize("labelled_copies", [1, 1500])
def test_near_duplicates_of_long_toxic_text_count_once(spark, labelled_copies):
    rng = random.Random(0)
    common_words = make_random_text(0, 300).split()
    insults = ["zork", "grue", "xyzzy"]
    texts = [
        rng.choices(common_words, k=40) + [insults[i % 3]] * 2 * (i % 5 == 0)
        for i in range(1000)
    ]
    benign_words = make_random_text(1, 1500).split()
    for _ in range(1500):
        texts.append(
            [
                rng.choice(common_words) if rng.random() < 0.01 else word
                for word in benign_words
            ]
        )
        texts[-1] += ["zork"] * 9
    docs_df = documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])
    labels_df = spark.range(1000 + labelled_copies).selectExpr(
        "id AS doc_id", "int(id % 5 = 0 OR id >= 1000) AS toxic"
    )
    score = plans.toxicity_score(docs_df, labels_df)
    with_benign_df = docs_df.union(documents(spark, [(-1, " ".join(benign_words))]))
    flagged_ids = {
        row.doc_id
        for row in with_benign_df.filter(score >= 0.3).select("doc_id").collect()
    }
    assert flagged_ids == {*range(0, 1000, 5), *range(1000, 2500)}


@pytest.mark.parametrize(
    ("rows", "confirmed"),
    [([], 0), (make_edge_case_rows(), 0), ([(0, None), (1, "")], 2)],
)
def test_flags_no_documents_without_usable_training_data(spark, rows, confirmed):
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, spark.range(confirmed).toDF("doc_id"), prior=0.1)
    assert [
        0 <= score < 0.3 for (score,) in docs_df.select(model.score(spark)).collect()
    ] == [True] * len(rows)


def test_negative_class_risk_stays_non_negative_when_positives_can_be_memorised():
    # Each positive has a unique feature that appears in no unlabelled example.
    positives = SparseExamples(np.arange(50), np.arange(50), np.ones(50), 50)
    unlabelled = SparseExamples(*np.zeros((3, 0), np.int64), 500)
    weights = fit_non_negative_pu(positives, unlabelled, features=50, prior=0.4)
    risk = (
        sigmoid(unlabelled.logits(weights)).mean()
        - 0.4 * sigmoid(positives.logits(weights)).mean()
    )
    assert risk > -0.01


def test_features_are_log_scaled_term_and_stem_counts(spark):
    texts = [
        None,
        "",
        "Zork, zork ZORK!",
        "frobnicate frobnify 12ab frobn",
        make_random_text(0, 400) * 2,
    ]

    def compute_expected_score(text):
        terms = re.findall(r"[^\W\d]+|\d+", (text or "").lower())
        counts = Counter(terms) + Counter(
            f"{term[:5]}-" for term in terms if len(term) > 5
        )
        total = (
            sum(math.log2(1 + count) for count in counts.values())
            / (1 + len(terms) / 100) ** 0.25
        )
        return 1 / (1 + math.exp(1 - 0.01 * total))

    model = ToxicityModel(
        BloomFilter(~np.zeros(1, np.uint64)), 0, np.r_[np.full(1 << 20, 0.01), -1]
    )
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score(spark)
    )
    assert [row[1] for row in sorted(scored_df.collect())] == pytest.approx(
        list(map(compute_expected_score, texts))
    )


@pytest.mark.parametrize("prior", [0.1, 0.95], ids=["whole risk", "below zero"])
def test_gradient_matches_finite_differences_of_corrected_risk(prior):
    rng = np.random.default_rng(0)
    matrices = (1 + rng.random((6, 3)), rng.random((9, 3)))
    weights = np.array([0.5, 1.0, 0.2, -2.0])

    def objective(weights):
        mean_p, mean_u = (
            np.mean(1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1])))
            for rows in matrices
        )
        assert (mean_u < prior * mean_p) == (prior > 0.5)
        return (
            prior * mean_p - mean_u
            if prior > 0.5
            else prior * (1 - mean_p) + mean_u - prior * mean_p
        )

    sparse_examples = (
        SparseExamples(*np.nonzero(rows), rows.ravel(), len(rows)) for rows in matrices
    )
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(*sparse_examples, weights, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_max_cells_limits_training_matrix_size(spark, monkeypatch):
    cell_counts = []

    def fit_spy(positives, unlabelled, *args):
        cell_counts.extend([len(positives.values), len(unlabelled.values)])
        return fit_non_negative_pu(positives, unlabelled, *args)

    monkeypatch.setattr(toxicity, "fit_non_negative_pu", fit_spy)
    choices = random.Random(0).choices
    common_words = make_random_text(0, 50).split()
    docs_df = documents(
        spark,
        [
            (i, " ".join(choices(common_words, k=30) + ["zork"] * (i % 5 == 0)))
            for i in range(1000)
        ],
    )
    model = fit_toxicity(
        docs_df, docs_df.filter("doc_id % 5 = 0"), prior=0.2, max_cells=60
    )
    assert 60 <= min(cell_counts) <= max(cell_counts) < 70
    assert docs_df.filter(model.score(spark) >= 0.3).count() == 200


def test_detects_90_percent_of_near_duplicates_at_80_percent_jaccard_similarity(spark):
    texts = [make_random_text(i, 202).split() for i in range(400)]
    rows = [
        (2 * i + copy, " ".join(words[20 * copy :][:182]))
        for i, words in enumerate(texts)
        for copy in (0, 1)
    ]
    deduplicated_df = select_representatives(
        documents(spark, rows), spark.range(0).selectExpr("id AS doc_id", "0 AS rank")
    ).texts
    counts_by_copy = Counter(
        row.id % 2 for row in deduplicated_df.select("id").collect()
    )
    assert counts_by_copy[0] == 400 and counts_by_copy[1] < 40
