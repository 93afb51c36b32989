"""Corpus jobs that run each operator on the `documents`, `labels` and `benchmark` input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import mark_contamination
from tierlake.llm.identifiers import IDENTIFIER_KINDS
from tierlake.llm.line_dedup import dedup_lines
from tierlake.llm.mixing import MixtureConfig, mix_sources
from tierlake.llm.quality import fit_quality, score_quality
from tierlake.llm.sanitisation import sanitise
from tierlake.llm.simhash import near_duplicate_groups
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.token_store import read_token_store, write_token_store
from tierlake.llm.toxicity import fit_toxicity_from_labels, score_toxicity
from tierlake.session import new_scratch_path, repartition_small_scan
from tierlake.sources.inputs import read_input

SCORE_THRESHOLD = 0.3
CONTEXT_TOKENS = 1024
END_ID = 2
# Upsample the curated domains and the lower-resource languages.
MIXTURE_CONFIG = MixtureConfig(
    domains={
        "books": tuple(f"src{number}" for number in range(12, 17)),
        "encyclopedia": tuple(f"src{number}" for number in range(17, 20)),
    },
    weights={
        "domain": {"web": 0.55, "books": 0.27, "encyclopedia": 0.18},
        "lang": {"en": 52, "de": 17, "fr": 17, "es": 14},
    },
    max_epochs=2,
    seed=42,
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the quality classifier."""
    return _in_fold(5, 0)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity classifier."""
    return _in_fold(4, 2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII and the words that disclose it as `kind:start:end` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the holdout labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_input(spark, data_dir, "labels")
    model = fit_toxicity_from_labels(docs, labels.filter(~is_toxicity_holdout()))
    return _select_predictions(score_toxicity(docs, model), is_toxicity_holdout())


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the holdout labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_input(spark, data_dir, "labels")
    model = fit_quality(docs, labels.filter(~is_quality_holdout()))
    return _select_predictions(score_quality(docs, model), is_quality_holdout())


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduped = dedup_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("n_removed", F.size("removed_lines").cast("long"))


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    benchmark = read_input(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return mark_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    token_counts = count_tokens(_read_documents(spark, data_dir))
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def mix_training_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture, with one row per sampled document and epoch."""
    return mix_sources(_read_documents(spark, data_dir), MIXTURE_CONFIG)


def store_and_verify(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a token store (to a scratch path by default) and summarise each document read back."""
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    write_token_store(docs, folder, END_ID)
    stored = read_token_store(docs.sparkSession, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def export_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the corpus as token ids and return each document's offset, length and checksum."""
    return store_and_verify(read_input(spark, data_dir, "documents"), folder)
