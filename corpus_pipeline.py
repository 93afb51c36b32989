"""Build a tokenized training mixture from a raw corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR STORE_FOLDER

`DATA_DIR` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage processes
the full output of the previous stage, which is materialised in the shared checkpoint directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tierlake.llm.decontamination import decontaminate
from tierlake.llm.mixing import mix_sources
from tierlake.llm.quality import fit_quality, filter_by_quality
from tierlake.llm.queries import (
    MIXTURE_CONFIG,
    SCORE_THRESHOLD,
    is_quality_holdout,
    store_and_verify,
)
from tierlake.llm.simhash import drop_near_duplicates
from tierlake.session import build_session, materialise, repartition_small_scan
from tierlake.sources.inputs import read_input

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the document columns and repartition small scans."""
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by nearest-neighbour quality score. Keep all if there are no labels."""
    docs = _select_document_columns(docs)
    labels = read_input(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.filter(~is_quality_holdout()))
    return filter_by_quality(docs, model, SCORE_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest `doc_id` in each near-duplicate group."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark passage."""
    return decontaminate(
        _select_document_columns(docs), read_input(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain and language weights."""
    return mix_sources(_select_document_columns(docs), MIXTURE_CONFIG).select(
        *DOCUMENT_COLUMNS
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row as token ids, then read it back to return its location, length and checksum."""
    return store_and_verify(docs, folder)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing tokens to `folder` (default: a temporary directory)."""
    docs = read_input(spark, sf_dir, "documents")
    *selection_stages, (_, output_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("store_folder")
    given = parser.parse_args()
    stored = run(build_session(), given.data_dir, given.store_folder)
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
