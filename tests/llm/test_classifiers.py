"""Test toxicity and quality scores on held-out rows. Insults and low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import read_raw_rows
from tests.fixtures import scale_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id, corpus, prose
from tierlake.llm import quality, queries, toxicity
from tierlake.session import create_local_dataframe
from tierlake.sources.inputs import read_input

JOBS = [(queries.rate_toxicity, "toxic", 4, 2), (queries.rate_quality, "quality", 5, 0)]


@pytest.mark.parametrize(("job", "label", "folds", "fold"), JOBS)
def test_holdout_recall_is_high_for_both_classes(spark, job, label, folds, fold):
    data_dir = scale_dir("sf0.1")
    rows_by_id = {row.doc_id: row for row in job(spark, data_dir).collect()}
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        example
        for example in read_raw_rows(data_dir, "labels")
        if rows_by_id[example["doc_id"]].held_out
    ]
    for true_class in (0, 1):
        predictions = [
            rows_by_id[example["doc_id"]].predicted
            for example in held_out
            if example[label] == true_class
        ]
        assert predictions.count(true_class) >= 0.9 * len(predictions)


@pytest.mark.parametrize(("job", "label", "folds", "fold"), JOBS)
def test_scores_depend_only_on_text_and_training_labels(
    spark, sample_dir, tmp_path, job, label, folds, fold
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df = read_input(spark, sample_dir, "labels").withColumn(label, flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = (
        read_input(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(2)
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_ordered_by_id(job(spark, str(folder)), "score")
        for folder in (sample_dir, tmp_path)
    )
    assert before == after


def test_non_negative_risk_gradient_matches_finite_differences():
    margins = np.array([4.0, 3.0, -1.0, 2.0, -2.0, -3.0, 0.5, -1.0])
    is_positive = np.arange(8) < 3
    strata = np.array([1, 1, 0, 1, 0, 0, 0, 0])

    def negative_risk(logits, stratum):
        losses = np.log1p(np.exp(logits)) * (strata == stratum)
        return losses[~is_positive].mean() - 0.3 * losses[is_positive].mean()

    def risk(logits):
        positive_risk = 0.3 * np.log1p(np.exp(-logits[is_positive])).mean()
        return positive_risk + sum(
            max(0, negative_risk(logits, stratum)) for stratum in (0, 1)
        )

    assert negative_risk(margins, 1) < 0 < negative_risk(margins, 0)
    numeric_gradient = [
        (risk(margins + step) - risk(margins - step)) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    analytic_gradient = toxicity.risk_gradient(margins, is_positive, strata, 0.3)
    assert analytic_gradient == pytest.approx(numeric_gradient, abs=1e-7)


def test_detects_unlabelled_toxic_documents(spark):
    texts = [f"{prose(n)} grobnak{n % 7}x" if n < 60 else prose(n) for n in range(300)]
    positive_ids = [(doc_id,) for doc_id in (*range(20), 0, None, 999)]
    positives_df = create_local_dataframe(spark, positive_ids, "doc_id long")
    model = toxicity.fit_toxicity(corpus(spark, texts), positives_df, prior=0.2)
    unseen_texts = [f"{prose(1000, 50_000)} GROBNAKISH", *EDGE_CASE_TEXTS]
    scores = collect_ordered_by_id(
        toxicity.score_toxicity(corpus(spark, texts + unseen_texts), model), "score"
    )
    assert [doc_id for doc_id, score in enumerate(scores) if score >= 0.3] == [
        *range(60),
        300,
    ]


def test_learns_insult_seen_only_in_unlabelled_toxic_documents(spark):
    insults = ["grobnak"] * 20 + ["grobnak snarfle"] * 40 + [""] * 240
    docs = corpus(spark, [f"{prose(n)} {insult}" for n, insult in enumerate(insults)])
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 20"), prior=0.2)
    clean_score, toxic_score = model.scores(
        pa.array([prose(999), f"{prose(999)} snarfle"])
    ).to_pylist()
    assert clean_score < 0.05 and toxic_score > 10 * clean_score


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [" ".join(f"x{group}y{n}" for n in range(100)) for group in range(30)]
    texts = [
        f"{prose(n)} {insult}" for n, insult in enumerate(insults * 12 + [""] * 1440)
    ]
    docs = corpus(spark, texts)
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 360"), prior=0.2)
    baseline_score, *scores = model.scores(
        pa.array(["", *" ".join(insults).split()])
    ).to_pylist()
    assert min(scores) > baseline_score


def test_toxicity_score_falls_back_to_prior_without_positive_examples(spark):
    docs = corpus(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit_toxicity(docs, docs.limit(0), prior=0.1)
    scores = collect_ordered_by_id(toxicity.score_toxicity(docs, model), "score")
    assert scores == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        prose(n) if n % 3 else prose(n).upper().replace(" ", "!! ") for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
    ]
    labels_df = create_local_dataframe(spark, labels, "doc_id long, quality int")
    return quality.fit_quality(corpus(spark, texts), labels_df, max_examples=80)


def test_blockwise_knn_scores_match_full_sort(quality_model, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_BLOCK", 7)
    texts = pa.array([prose(n, 20) + " LOUD!!" * (n % 40) for n in range(200, 260)])
    similarities = quality_model.embed(texts) @ quality_model.vectors.T
    neighbour_indices = np.argsort(-similarities, axis=1)[:, : quality.NEIGHBOURS]
    weights = np.take_along_axis(similarities, neighbour_indices, axis=1)
    expected = np.average(
        quality_model.labels[neighbour_indices], axis=1, weights=weights
    )
    assert len(quality_model.labels) == 80
    assert quality_model.scores(texts).to_pylist() == pytest.approx(expected)


def test_knn_breaks_ties_by_id():
    model = quality.QualityModel(
        np.ones(1), np.ones((1, 1)), np.ones((5, 1)), np.zeros(5), 2
    )
    assert model.nearest(np.ones((1, 1)))[1].tolist() == [[0, 1]]


def test_drops_low_quality_text_and_scores_empty_text_with_prior(spark, quality_model):
    docs = corpus(spark, [prose(500), prose(501).upper().replace(" ", "!! "), None, ""])
    prior = quality_model.labels.mean()
    assert collect_ordered_by_id(
        quality.score_quality(docs, quality_model), "score"
    ) == [1, 0, prior, prior]
    assert collect_ordered_by_id(
        quality.filter_by_quality(docs, quality_model), "doc_id"
    ) == [0, 2, 3]
