"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from plyhouse.llm import plans
from plyhouse.runtime import materialize, shared_folder
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, read_table_rows


def run_stages(spark, docs_df, folder):
    return [
        docs_df := materialize(stage(spark, docs_df, folder))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, medium):
    raw_df = plans.read_table(spark, medium, "documents")
    *stage_dfs, packed_df = run_stages(spark, raw_df, medium)
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs)
    non_toxic, stripped, deduplicated, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    toxic_ids = {
        row.doc_id
        for row in plans.toxicity_scores(spark, medium)
        .filter("predicted = 1")
        .collect()
    }
    assert toxic_ids and non_toxic == {
        doc_id: text
        for doc_id, text in read_document_rows(medium)
        if doc_id not in toxic_ids
    }
    assert stripped.keys() == non_toxic.keys() and stripped != non_toxic
    assert all(
        set(text.splitlines()) <= set(non_toxic[doc_id].splitlines())
        for doc_id, text in stripped.items()
    )
    assert stage_dfs[1].filter("n_chars <> length(text)").isEmpty()

    # Stripping lines must not let duplicate or contaminated documents escape detection.
    def find_duplicate_ids(rows):
        return {
            doc_id
            for doc_id, _, canonical_id in brute_force.find_near_duplicate_groups(rows)
            if doc_id != canonical_id
        }

    duplicate_ids = find_duplicate_ids({*stripped.items(), *non_toxic.items()})
    assert deduplicated == {
        doc_id: text for doc_id, text in stripped.items() if doc_id not in duplicate_ids
    }
    assert duplicate_ids > find_duplicate_ids(
        stripped.items()
    ) and duplicate_ids >= find_duplicate_ids(non_toxic.items())
    benchmark_items = [item["text"] for item in read_table_rows(medium, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id in deduplicated
        if any(item in non_toxic[doc_id] for item in benchmark_items)
    }
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if doc_id not in contaminated_ids
    }
    assert any(
        all(item not in deduplicated[doc_id] for item in benchmark_items)
        for doc_id in contaminated_ids
    )

    packed_rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.PACKING_TOKENIZER))
    assert_same_rows(
        (row[:5] for row in packed_rows),
        brute_force.pieces(decontaminated.items(), tokenizer, 2048),
    )
    assert (
        brute_force.count_sequences(packed_rows, 2048)
        < sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_run_leaves_only_final_output_in_shared_folder(spark, small):
    existing_paths = set(Path(shared_folder(spark)).glob("plyhouse/*"))
    assert (
        100
        < corpus_pipeline.run(spark, small).filter("piece = 0").count()
        < len(read_document_rows(small))
    )
    assert len(set(Path(shared_folder(spark)).glob("plyhouse/*")) - existing_paths) == 1


@pytest.fixture
def folder(tmp_path):
    labels = {
        "doc_id": [*range(100, 300), 100, None, 5],
        "toxic": [1, 0, 0, 0, 0] * 40 + [0, 1, None],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [make_random_text(5, 20), None]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_stages_preserve_columns_for_edge_case_rows(spark, folder):
    # "zork" is a made-up placeholder for a toxic word.
    labelled_rows = [
        (i, f"it is {make_random_text(i, 20)}" + " zork" * (i % 5 == 0))
        for i in range(100, 300)
    ]
    rows = [
        *make_edge_case_rows(),
        *labelled_rows,
        (14, f"{make_random_text(14, 30)}\n{make_random_text(1, 60)}"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text"))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    *stage_dfs, packed_df = run_stages(spark, docs_df, folder)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert stage_dfs[0].count() == len(rows) - 40

    clean_df = stage_dfs[-1]
    stripped_text = make_random_text(14, 30)
    assert clean_df.subtract(docs_df).select("doc_id", "text", "n_chars").collect() == [
        (14, stripped_text, len(stripped_text))
    ]
    clean_texts = {
        text for doc_id, text in rows if doc_id != 7 and "zork" not in (text or "")
    }
    clusters = brute_force.cluster_by_distance(
        set(map(brute_force.fingerprint, clean_texts)), 2
    )
    assert clean_df.count() == packed_df.filter("piece = 0").count() == len(clusters)


def test_handles_empty_input_without_documents_table(spark, folder):
    *stage_dfs, packed_df = run_stages(spark, docs_df := documents(spark, []), folder)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs) and packed_df.isEmpty()
