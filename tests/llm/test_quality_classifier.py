import numpy as np
import pytest
from pyspark.sql import functions as F

from firmline.llm import queries
from firmline.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    fit_neighbour_model,
    compute_term_vector,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_extra_columns

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    return generate_prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark, corpus):
    documents_df = corpus(
        (doc_id, generate_prose(doc_id, 80) if doc_id % 3 else junk(doc_id, 80))
        for doc_id in range(90)
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)], LABELS_SCHEMA
    )
    return fit_neighbour_model(
        documents_df, labels_df, max_examples=60, dimensions=16, neighbours=30
    )


def test_classifies_held_out_documents_accurately(spark, sample):
    scored_df = queries.quality_scores(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        collect_sorted_rows(
            scored_df.filter("held_out").groupBy("quality").agg(F.avg("predicted"))
        )
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1


def test_held_out_labels_have_no_effect_on_the_model(spark, sample, tmp_path):
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, sample, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = queries.read_table(spark, sample, "documents")
    baseline, retrained = (
        queries.fit_quality_model(documents_df, data_dir)
        for data_dir in (sample, str(tmp_path))
    )
    assert np.array_equal(baseline.labels, retrained.labels) and np.allclose(
        baseline.vectors, retrained.vectors
    )


def test_batched_scores_match_per_document_knn_search(corpus, model):
    texts = [
        f"{generate_prose(seed, seed % 50)} {junk(seed, 25)}" for seed in range(600)
    ]
    assert model.vectors.shape == (60, 16)
    for _, text, score, _ in classify_quality(
        corpus(enumerate(texts)).coalesce(1), model
    ).collect():
        vector = compute_term_vector(text.encode()) @ model.projection
        neighbours = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels),
            reverse=True,
        )[:30]
        votes = [(cosine**8, label) for cosine, label in neighbours if cosine > 0]
        assert score == pytest.approx(
            sum(w * label for w, label in votes) / sum(w for w, _ in votes), abs=1e-6
        )


def test_scores_long_texts_without_truncation(corpus, model):
    rows = [
        (1, generate_prose(1, 100_000)),
        (2, f"{generate_prose(1, 5_000)} {junk(1, 95_000)}"),
    ]
    filtered_df = drop_low_quality(with_extra_columns(corpus(rows), "score"), model)
    assert collect_sorted_rows(filtered_df.drop("text")) == [
        (1, "extra")
    ] and "Exchange" not in get_physical_plan(filtered_df)


def test_edge_case_rows_have_valid_scores_and_blank_texts_score_zero(corpus, model):
    scored_df = classify_quality(
        with_extra_columns(corpus(enumerate(EDGE_CASE_TEXTS * 2)), "score predicted"),
        model,
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and scores == scores[: len(EDGE_CASE_TEXTS)] * 2
        and all(0 <= score <= 1 for score in scores)
    )


def test_includes_all_tied_neighbours_and_ignores_invalid_labels(spark, corpus):
    documents_df = corpus(
        [
            *((doc_id, "the same text") for doc_id in range(5)),
            (0, "the same text"),
            (5, None),
        ]
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 1), (2, 1), (3, 1), (3, 0), (4, None), (5, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    model_with_ties = fit_neighbour_model(
        with_extra_columns(documents_df, "quality terms"), labels_df, neighbours=1
    )
    assert model_with_ties.vote([b"the same text"]).tolist() == [0.75]


def test_handles_empty_tables(spark, corpus, model):
    assert classify_quality(corpus([]), model).isEmpty()
    empty_model = fit_neighbour_model(
        corpus([]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scored_df = classify_quality(corpus([(1, "word"), (2, None)]), empty_model)
    assert collect_sorted_rows(scored_df) == [(1, "word", 0.5, 0), (2, None, 0, 0)]
