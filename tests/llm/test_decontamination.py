"""Tests for benchmark decontamination. All questions are synthetic and do not come from a real benchmark."""

import random

import numpy as np
import pytest

from plyhouse.llm import bloom, plans
from plyhouse.llm.bloom import bloom_filter, split_by_bloom_filter
from plyhouse.llm.decontamination import drop_contaminated, find_contamination
from plyhouse.operators import skew
from plyhouse.runtime import literal_table
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)
from tests.support import assert_same_rows, read_table_rows

QUESTION_TEMPLATE = """{} rides {} {} to the lake and then meets {} near the old mill, where both of them rest
    for {} {}. How far does {} ride in total?"""
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mia", 12, "km", "Noor", 30, "minutes", "Mia"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which river flows through the capital of Peru?"),
    (3, "1, 1, 2, 3, 5, 8, 13, 21, 34"),
    (4, "Yes or no?"),
    (5, None),
    (6, ""),
    (7, ORIGINAL_QUESTION),
    (None, make_random_text(50, 20)),
]


@pytest.fixture
def benchmark(spark):
    return literal_table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("hot_rows", [skew.HOT_KEY_ROWS, 1], ids=["plain", "salted"])
def test_detects_question_variants_with_consistent_slot_values(
    spark, benchmark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    # Map each passage to (leaked item IDs, whether the match is verbatim), or None if it is clean.
    cases = {
        ORIGINAL_QUESTION: ([1], True),
        QUESTION_TEMPLATE.format(
            "Jean-Luc", "1,250.5", "miles", "Élodie", "twenty five", "hours", "Jean-Luc"
        ): ([1], False),
        ORIGINAL_QUESTION.replace("12 km", "7m").replace(",", " –"): ([1], False),
        QUESTION_TEMPLATE.format("Ben", 3, "miles", "Kim", 4, "hours", "Kim"): None,
        QUESTION_TEMPLATE.format("Ben", 3, "miles", "Ben", 4, "hours", "Ben"): None,
        "which river flows through the capital of Chad": ([2], False),
        "Which river flows through the capital of the north?": None,
        "1, 1, 2, 3, 5, 8, 13, 21, 34": ([3], True),
        "7, 7, 2, 3, 5, 8, 13, 21, 34": None,
        "Yes or no?": None,
        make_random_text(50, 13): ([], True),
        make_random_text(50, 12): None,
    }
    rows = [
        (i, f"{make_random_text(i, 9)} {passage}\n{make_random_text(i + 20, 9)}")
        for i, passage in enumerate(cases)
    ]
    results = sorted(find_contamination(documents(spark, rows), benchmark).collect())
    actual = [
        (row.item_ids, row.leaks[0].verbatim) if row.contaminated else None
        for row in results
    ]
    assert actual == list(cases.values())
    assert [rows[0][1][leak.start : leak.end] for leak in results[0].leaks] == [
        ORIGINAL_QUESTION.removesuffix("?")
    ]


def test_case_variant_is_reported_as_single_verbatim_leak(spark, benchmark):
    case_transforms = (str, str.lower, str.upper, str.title, str.swapcase)
    variants = [
        (item_id, transform(text).removesuffix("?"))
        for item_id, text in BENCHMARK_ITEMS[:2]
        for transform in case_transforms
    ]
    rows = [
        (i, f"{make_random_text(i, 9)} {variant}? {make_random_text(i + 20, 9)}")
        for i, (_, variant) in enumerate(variants)
    ]
    results = sorted(find_contamination(documents(spark, rows), benchmark).collect())
    for row, (_, text), (item_id, variant) in zip(results, rows, variants, strict=True):
        leaks = [
            (text[leak.start : leak.end], leak.verbatim, leak.item_ids)
            for leak in row.leaks
        ]
        assert leaks == [(variant, True, [item_id])]


def test_edge_case_rows_are_evaluated_independently(spark, benchmark):
    df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (8, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
            (20, f"{make_random_text(9, 20_000)} {ORIGINAL_QUESTION}"),
        ],
    )
    clean_df = drop_contaminated(df, benchmark)
    assert clean_df.columns == df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


PROBLEM_TEMPLATES = [
    "{a} has {0} apples and buys {1} more at the market, then gives {2} to {b} and eats {3}. How many has {a} left?",
    "A tank holds {0} {u} and loses {1} {u} every {2} {v}, while {a} pours in {3} {u}. When will {b} find it empty?",
    "Si {a} marche {0} {u} par étape et que {b} en fait {1} de plus pendant {2} {v}, combien en reste sur {3} ?",
]
ORIGINAL_PROBLEMS = [
    template.format(12, 5, 3, 2, a="Mia", b="Tom", u="km", v="hours")
    for template in PROBLEM_TEMPLATES
]


def make_variants(count, choose_names=lambda rng, names: rng.sample(names, 2)):
    """Cycle through the problem templates, filling each with random small numbers, names and units."""
    rng = random.Random(0)
    for i in range(count):
        numbers = rng.choices([*range(1, 21), "seven", "deux", "2.5"], k=4)
        a, b = choose_names(rng, ["Ada", "Jean-Luc", "Noor", "Élodie", "Li Wei"])
        u, v = rng.choices(["litres", "kg", "miles", "days", "jours", "%"], k=2)
        yield PROBLEM_TEMPLATES[i % 3].format(*numbers, a=a, b=b, u=u, v=v)


def collect_contamination_flags(spark, rows, items):
    benchmark_df = literal_table(spark, enumerate(items), "item_id bigint, text string")
    return (
        find_contamination(documents(spark, rows), benchmark_df)
        .select("doc_id", "contaminated")
        .collect()
    )


def test_flags_all_variants_and_no_word_permutations(spark):
    sample = random.Random(1).sample
    permuted_texts = [
        " ".join(sample(text.split(), len(text.split()))) for text in make_variants(600)
    ]
    rows = [
        (i, f"{make_random_text(i, 30)}. {text}\n{make_random_text(-i, 30)}")
        for i, text in enumerate([*make_variants(600), *permuted_texts])
    ]
    flags = [
        flag
        for _, flag in sorted(
            collect_contamination_flags(spark, rows, ORIGINAL_PROBLEMS)
        )
    ]
    assert (np.mean(flags[:600]), np.mean(flags[600:])) == (1, 0)


def test_short_items_match_only_whole_lines(spark):
    texts = [
        "Yes or no?",
        "so\r\n  YES or no\r\nthen",
        "yes\nor no",
        "42",
        "yes or no then",
        "a yes or no",
        "41",
        "?",
    ]
    flags = collect_contamination_flags(
        spark, list(enumerate(texts)), ["Yes or no?", "42", "?"]
    )
    assert sorted(flags) == [(i, i < 4) for i in range(len(texts))]


def test_contamination_flags_match_reference(spark):
    rng = random.Random(2)
    items = [
        *ORIGINAL_PROBLEMS,
        "Two words",
        make_random_text(5, 20),
        BENCHMARK_ITEMS[2][1],
        None,
    ]
    word_lists = [
        text.split()
        for text in make_variants(240, lambda rng, names: rng.choices(names, k=2))
    ]
    for words in word_lists[80:]:
        words[rng.randrange(len(words))] = rng.choice(["other", "Ada", "9", "kg", "\n"])
    rows = [
        *make_edge_case_rows(),
        (None, items[0]),
        (8, items[1].upper()),
        (8, items[1].upper()),
    ]
    rows += [
        (100 + i, " ".join(words[rng.randrange(8) :]))
        for i, words in enumerate(word_lists)
    ]
    expected = [
        (doc_id, any(brute_force.leaks(text, item) for item in items))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_contamination_flags(spark, rows, items), expected)
    assert 0.3 < np.mean([flag for _, flag in expected]) < 0.8


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert find_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
    ).collect() == [(1, False, [], [])]


def test_stored_corpus_matches_reference(spark, medium):
    items = [
        (item["item_id"], item["text"]) for item in read_table_rows(medium, "benchmark")
    ]
    item_ids_by_doc = {
        doc_id: [item_id for item_id, passage in items if passage in text]
        for doc_id, text in read_document_rows(medium)
    }
    assert any(item_ids_by_doc.values())
    assert_same_rows(
        plans.benchmark_contamination(spark, medium).select("doc_id", "item_ids"),
        item_ids_by_doc.items(),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(1 << 64, size=120_000, dtype=np.uint64)
    members_df = literal_table(spark, zip(hashes[:20_000].view(np.int64)), "key bigint")
    matches = bloom_filter(members_df, "key", 20_000)(hashes)
    assert matches[:20_000].all()
    assert matches[20_000:].mean() < 0.001


@pytest.mark.parametrize(
    ("blocks", "most_suspects"),
    [(1 << 21, 5050), (16, 100_000)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, blocks, most_suspects
):
    monkeypatch.setattr(bloom, "_MOST_JOINED_BLOCKS", blocks)
    df = spark.range(100_000)
    splits = split_by_bloom_filter(df, df.filter("id % 20 = 0"), ["id"], 5000)
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_numpy() for split_df in splits
    )
    assert np.array_equal(
        np.sort(np.r_[candidate_ids, unmatched_ids]), np.arange(100_000)
    )
    assert (unmatched_ids % 20).all() and len(candidate_ids) <= most_suspects
