"""Run every job on tables where a task sees only null or empty text, or only invalid UTF-8."""

import pytest

import corpus_pipeline
from plyhouse.llm import plans
from plyhouse.runtime import literal_table

JOBS = [
    plans.line_dedup,
    plans.suffix_array_dedup,
    plans.host_quality,
    plans.token_counts,
    plans.url_verdicts,
    plans.simhash_groups,
    plans.benchmark_contamination,
    plans.substring_dedup,
    plans.toxicity_scores,
    plans.packed_sequences,
    plans.token_files,
    plans.whitened_embeddings,
    plans.token_alignment,
]

# The invalid UTF-8 bytes are synthetic test data.
TEXTS = {
    "wordless": [None, b"", None],
    "broken": [b"\xff\xfe caf\xc3 " * 20] * 2 + [b"\x80"],
}


@pytest.fixture(scope="module", params=TEXTS)
def folder(spark, tmp_path_factory, request):
    data_dir = tmp_path_factory.mktemp(request.param)
    raw_df = literal_table(
        spark, enumerate(TEXTS[request.param]), "id bigint, bytes binary"
    ).coalesce(1)
    text_exprs = (f"string(bytes) AS {name}" for name in ("text", "url", "source"))
    id_exprs = (f"id AS {name}" for name in ("doc_id", "page_id", "item_id", "vec_id"))
    df = raw_df.selectExpr(
        *id_exprs, "1 AS toxic", "array(float(id)) AS embedding", *text_exprs
    )
    for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_result_per_input_row(spark, folder, job):
    assert sorted(row[0] for row in job(spark, folder).collect()) == [0, 1, 2]


def test_pipeline_output_is_empty_when_all_documents_are_labelled_toxic(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
