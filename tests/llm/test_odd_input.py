"""Test every operator on empty tables, nulls, duplicates, long texts and arbitrary column names."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tierlake.llm import quality, toxicity
from tierlake.llm.decontamination import mark_contamination
from tierlake.llm.frames import SLICE_BYTES
from tierlake.llm.line_dedup import dedup_lines
from tierlake.llm.mixing import MixtureConfig, mix_sources
from tierlake.llm.queries import store_and_verify
from tierlake.llm.sanitisation import sanitise
from tierlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tierlake.llm.sketches import sketch_documents
from tierlake.llm.token_counts import count_tokens
from tierlake.session import materialise, create_local_dataframe

# Names that the operators use for intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "key",
    "_key",
    "VALUE",
    "findings",
    "hidden",
    "copies",
    "chosen",
    "a.b",
    "label",
]
PASSTHROUGH_COLUMNS += [
    "fingerprint",
    "component",
    "row",
    "rows",
    "tie",
    "leaf",
    "term",
    "features",
]
RESULT_COLUMNS = ["score", "spans", "n_tokens", "epoch", "sketch", "removed_lines"]
LONG_TEXT = "\n".join([prose(1, 500)] * 900)
ROWS = [
    (doc_id, text, "en", "a")
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
]
ROWS += [(None, prose(2), None, None), (None, None, None, None)] + [
    (20, prose(3), "de", "a")
] * 2


def labels(docs):
    rows = [
        (4, 1, 0),
        (5, 0, 1),
        (20, 1, 1),
        (20, 1, 1),
        (6, None, None),
        (None, 1, 1),
        (8, 1, 0),
    ]
    return create_local_dataframe(
        docs.sparkSession, rows, "doc_id long, quality int, toxic int"
    )


def benchmark(docs):
    return create_local_dataframe(
        docs.sparkSession, [(1, prose(1, 12))], "item_id long, text string"
    )


# Operators that preserve their input columns, each paired with one column that it overwrites.
OPERATORS = {
    "sanitise": (sanitise, "spans"),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_from_labels(docs, labels(docs))
        ),
        "score",
    ),
    "quality": (
        lambda docs: quality.score_quality(
            docs, quality.fit_quality(docs, labels(docs))
        ),
        "score",
    ),
    "lines": (dedup_lines, "removed_lines"),
    "contamination": (lambda docs: mark_contamination(docs, benchmark(docs)), "spans"),
    "counts": (count_tokens, "n_tokens"),
    "mixing": (lambda docs: mix_sources(docs, MixtureConfig(max_epochs=1)), "epoch"),
    "sketches": (sketch_documents, "sketch"),
}
OTHER_OPERATORS = {
    "drop": drop_near_duplicates,
    "groups": near_duplicate_groups,
    "store": store_and_verify,
}


@pytest.fixture(scope="module")
def results(spark):
    """Yield a future for each operator's result on edge-case and empty input.

    The jobs spend most of their time waiting, so they run concurrently.
    """
    assert len(LONG_TEXT) > SLICE_BYTES
    base_df = create_local_dataframe(
        spark, ROWS, "doc_id long, text string, lang string, source string"
    )
    docs = materialise(base_df).withColumns(
        {name: F.lit(name) for name in PASSTHROUGH_COLUMNS + RESULT_COLUMNS}
    )
    operators = {
        name: operator for name, (operator, _) in OPERATORS.items()
    } | OTHER_OPERATORS
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, scenario): pool.submit(
                lambda transform, df: transform(df).toArrow(), operator, input_df
            )
            for name, operator in operators.items()
            for scenario, input_df in (
                ("odd", docs),
                ("empty", docs.filter("doc_id < 0")),
            )
        }


@pytest.mark.parametrize("name", [*OPERATORS, *OTHER_OPERATORS])
def test_empty_corpus_returns_same_columns_and_no_rows(results, name):
    empty_result = results[name, "empty"].result()
    edge_case_result = results[name, "odd"].result()
    assert (empty_result.column_names, empty_result.num_rows) == (
        edge_case_result.column_names,
        0,
    )


@pytest.mark.parametrize("name", [*OPERATORS, "groups", "store"])
def test_returns_one_output_row_per_input_row(results, name):
    doc_ids = results[name, "odd"].result()["doc_id"].to_pylist()
    assert Counter(doc_ids) == Counter(row[0] for row in ROWS)


@pytest.mark.parametrize("name", [*OPERATORS, "drop"])
def test_other_columns_pass_through(results, name):
    actual = results[name, "odd"].result()
    for column in PASSTHROUGH_COLUMNS:
        assert actual[column].unique().to_pylist() == [column]


@pytest.mark.parametrize("name", OPERATORS)
def test_output_column_overwrites_existing_column(results, name):
    column = OPERATORS[name][1]
    values = results[name, "odd"].result()[column].to_pylist()
    assert column not in values and None not in values
