"""Tests for boilerplate line removal. All site notices and user names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plyhouse.llm import line_fields, line_templates, plans
from plyhouse.llm.line_templates import drop_template_lines, find_line_templates
from plyhouse.operators import skew
from tests.llm.brute_force import rank, words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)
from tests.support import assert_same_rows, get_shuffle_write_bytes


def expected_rows(rows, min_documents):
    """Deduplicate lines in pure Python as a reference, using a two-word prefix and a similarity threshold of 0.7."""

    def mask_line(line):
        masked = tuple(
            "<*>" if re.search("[0-9]", word) else word for word in words(line)
        )
        return (
            masked
            if re.search("[A-Za-z\x80-\U0010ffff]", "".join(masked))
            else tuple(words(line))
        )

    def get_field_keys(pattern):
        return [(len(pattern), pattern[:2], *field) for field in enumerate(pattern)]

    ids_by_pattern = defaultdict(set)
    frequencies = Counter()
    templates = {}
    ids_by_template = defaultdict(set)
    for doc_id, text in rows:
        for pattern in filter(None, map(mask_line, (text or "").split("\n"))):
            ids_by_pattern[pattern].add(rank(doc_id))
    for pattern, ids in ids_by_pattern.items():
        frequencies.update(dict.fromkeys(get_field_keys(pattern), len(ids)))
    for pattern, ids in ids_by_pattern.items():
        counts = [frequencies[field] for field in get_field_keys(pattern)]
        support = sorted(counts)[-math.ceil(7 * len(pattern) / 10)]
        templates[pattern] = tuple(
            word if 2 * count > support else "<*>"
            for word, count in zip(pattern, counts)
        )
        ids_by_template[templates[pattern]] |= ids

    first_id_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for pattern in map(words, (text or "").split("\n")):
            if len(pattern) > 3 or len(" ".join(pattern).encode()) > 50:
                first_id_by_line.setdefault(tuple(pattern), rank(doc_id))

    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        ids_per_line = (
            ids_by_template[templates.get(mask_line(line))] for line in lines
        )
        retained_lines = [
            line
            for line, ids in zip(lines, ids_per_line)
            if len(ids) < min_documents or min(ids) == rank(doc_id)
        ]
        retained_lines = [
            line
            for line in retained_lines
            if first_id_by_line.get(tuple(words(line)), math.inf) >= rank(doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_case_rows_preserve_extra_columns(spark):
    df = documents(spark, make_edge_case_rows())
    cleaned_df = drop_template_lines(df, find_line_templates(df, min_documents=2))
    assert cleaned_df.columns == [*df.columns, "n_lines"]
    expected = [(*row, "extra") for row in expected_rows(make_edge_case_rows(), 2)]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped", "dropped"), expected
    )


def test_stored_corpus_matches_reference(spark, medium):
    expected = list(expected_rows(read_document_rows(medium), 10))
    assert_same_rows(plans.line_dedup(spark, medium), expected)
    assert (
        0.02 < sum(row[3] for row in expected) / sum(row[2] for row in expected) < 0.2
    )


@pytest.mark.parametrize("hot_rows", [skew.HOT_KEY_ROWS, 1], ids=["plain", "salted"])
def test_removes_exact_duplicate_lines_after_first_document(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    duplicate_lines = [
        make_random_text(1, 60),
        "Printed in spring 1999",
        "漢字かな" * 5,
    ]
    # Very short lines, lines that differ by a number and lines repeated only within one document are retained.
    retained_texts = [
        f"Thank you all\nPage {i} of the book\n{make_random_text(i + 2, 9)}\n{make_random_text(i + 2, 9)}"
        for i in range(2)
    ]
    texts = [
        "\n".join([retained_texts[0], *duplicate_lines]),
        "\n".join([retained_texts[1], *(f" {line}\r" for line in duplicate_lines)]),
    ]
    df = documents(spark, list(enumerate(texts)))
    result = find_line_templates(df)
    assert_same_rows(
        drop_template_lines(df, result).select("doc_id", "text"),
        [(0, texts[0]), (1, retained_texts[1])],
    )
    assert_same_rows(
        result.templates.select("template", "n_documents", "first_id"),
        [(line, 2, 0) for line in duplicate_lines],
    )


def test_shuffle_size_is_bounded_when_all_leaves_pass_bloom_filter(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(
        line_templates,
        "bloom_filter",
        lambda *_: lambda hashes: np.ones(len(hashes), bool),
    )
    rows = read_document_rows(medium)
    bytes_before = get_shuffle_write_bytes(spark)
    assert_same_rows(plans.line_dedup(spark, medium), expected_rows(rows, 10))
    assert get_shuffle_write_bytes(spark) - bytes_before < 3 * sum(
        len(text.encode()) for _, text in rows
    )


def test_leaf_split_across_batches_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(line_fields, "_BATCH_BYTES", 1000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    choice = random.Random(0).choice
    places = make_random_text(0, 12).split()
    template = "Sent from {} by {} {} noon"
    rows = [
        (
            i,
            template.format(
                choice(places),
                make_random_text(i, 1),
                choice(["in", "at", make_random_text(i, 1)]),
            ),
        )
        for i in range(400)
    ]
    df = documents(spark, rows)
    expected = list(expected_rows(rows, 30))
    cleaned_df = drop_template_lines(df, find_line_templates(df, min_documents=30))
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert 100 < sum(row[3] for row in expected) < 350


def test_handles_empty_input(spark):
    df = documents(spark, [])
    assert drop_template_lines(df, find_line_templates(df)).isEmpty()


@pytest.mark.parametrize("hot_rows", [skew.HOT_KEY_ROWS, 5], ids=["plain", "salted"])
def test_masks_variable_fields_and_preserves_prose(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    # The prose falls in the same leaf as the first notice, and the numeric lines would all be identical if masked.
    bodies = [
        f"Posted by {make_random_text(i, 7)}\n\n| {i} | {7 * i} |" for i in range(30)
    ]
    notices = [
        f"Posted by {make_random_text(100 + i, 1)} on {('Monday', 'Friday', 'Sunday')[i % 3]} in the open forum\n"
        f"{i}  readers liked this page\r"
        for i in range(30)
    ]
    df = documents(spark, [(i, f"{bodies[i]}\n{notices[i]}") for i in range(30)])
    result = find_line_templates(df)
    assert_same_rows(
        result.templates.select("template", "n_documents", "first_id"),
        [
            ("Posted by <*> on <*> in the open forum", 30, 0),
            ("<*> readers liked this page", 30, 0),
        ],
    )
    assert_same_rows(
        drop_template_lines(df, result, keep_first=False).select("doc_id", "text"),
        enumerate(bodies),
    )
    assert drop_template_lines(df, result).filter("n_dropped = 0").select(
        "doc_id"
    ).collect() == [(0,)]
