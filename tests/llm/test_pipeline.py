"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import row_multiset, read_raw_rows, run_sql
from tests.fixtures import scale_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tierlake.llm import sql
from tierlake.session import materialise, create_local_dataframe
from tierlake.sources.inputs import read_input

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, docs, data_dir) -> list[list]:
    """Run the stages in order and collect each stage's output rows."""
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir))
        outputs.append(docs)
    expected_dtypes = create_local_dataframe(spark, [], DOCUMENT_SCHEMA).dtypes
    assert [output.dtypes for output in outputs[:-1]] == [expected_dtypes] * 4
    return [output.collect() for output in outputs]


def get_doc_ids(rows) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = scale_dir("sf0.01")
    docs = read_input(spark, data_dir, "documents")
    filtered, deduped, decontaminated, mixed, stored = collect_stage_outputs(
        spark, docs, data_dir
    )

    labels = read_raw_rows(data_dir, "labels")
    correctly_classified = [
        row
        for row in labels
        if (row["doc_id"] in get_doc_ids(filtered)) == row["quality"]
    ]
    assert len(correctly_classified) >= 0.97 * len(labels)
    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len(filtered)
        < 1.2 * len(deduped)
    )
    contaminated = run_sql(
        data_dir, f"FROM ({sql.BENCHMARK_CONTAMINATION}) WHERE contaminated"
    ).to_pylist()
    assert (
        get_doc_ids(decontaminated)
        == get_doc_ids(deduped) - get_doc_ids(contaminated)
        != get_doc_ids(deduped)
    )

    assert set(mixed) < set(decontaminated)
    english_chars = sum(row.n_chars for row in mixed if row.lang == "en")
    assert english_chars / sum(row.n_chars for row in mixed) == pytest.approx(
        0.55, abs=0.05
    )
    assert Counter(row.doc_id for row in stored) == Counter(row.doc_id for row in mixed)
    assert row_multiset(corpus_pipeline.run(spark, data_dir)) == Counter(
        map(tuple, stored)
    )


@pytest.mark.parametrize("size", [0, None])
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, sample_dir, size
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    rows = [(1000 + i, text, "en", "src1", None) for i, text in enumerate(texts)] * 2
    docs = create_local_dataframe(spark, [*rows, (None,) * 5][:size], DOCUMENT_SCHEMA)
    docs = materialise(
        docs.withColumns(dict.fromkeys(["score", "epoch", "start"], F.lit("x")))
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, sample_dir)
        assert name == "token_output" or result_df.columns == list(
            corpus_pipeline.DOCUMENT_COLUMNS
        )
        assert bool(result_df.collect()) == (size is None)
