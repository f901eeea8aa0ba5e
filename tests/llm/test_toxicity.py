"""Tests for the toxicity model on held-out texts. The insults are synthetic nonsense words."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starmart.llm.queries import (
    is_held_out,
    read_table,
    train_toxicity_model,
    score_toxicity,
)
from starmart.llm.toxicity import ToxicityModel, TrainingConfig
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_dir

INSULTS = ["blorp", "zwack", "grumf", "snerd", "fnörd"]


def make_text(seed: int) -> str:
    """Generate a text that is toxic if ``seed`` is a multiple of five."""
    insults = random.Random(seed).sample(INSULTS, 2) if seed % 5 == 0 else []
    return " ".join(
        [
            generate_text(seed, 40, vocabulary=900),
            *insults,
            generate_text(-seed, 40, vocabulary=900),
        ]
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model with only a third of the toxic texts labelled and a third of all rows duplicating one clean text."""
    docs = documents(
        spark,
        [
            *((n, make_text(n)) for n in range(1000, 2000)),
            *[(7000, make_text(1))] * 500,
            *make_edge_case_rows(99),
        ],
    )
    positive_ids = create_literal_table(
        spark, [(None,), *[(n,) for n in range(1005, 2000, 15)] * 2], "doc_id long"
    )
    return ToxicityModel.fit(
        with_conflicting_columns(docs),
        positive_ids,
        0.2,
        TrainingConfig(max_unlabelled=800),
    )


def test_classifies_unseen_texts(model):
    scores = model.scores_of(pa.array([make_text(n) for n in range(5000, 5500)]))
    assert (scores >= 0.5).tolist() == [n % 5 == 0 for n in range(500)]


def test_trains_on_corpus_much_larger_than_unlabelled_sample(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(10_000, 20_000)])
    model = ToxicityModel.fit(
        docs,
        docs.filter("doc_id % 10 = 0"),
        0.2,
        TrainingConfig(max_confirmed=800, max_unlabelled=800),
    )
    scores = model.scores_of(pa.array([make_text(n) for n in range(500)]))
    assert (scores >= 0.5).tolist() == [n % 5 == 0 for n in range(500)]


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 700_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (500, long_text),
                *[(501, f"{long_text} BLORP,Zwack!")] * 2,
            ],
        )
    )
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and [
        row.doc_id for row in scored if row.predicted
    ] == [501, 501]
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert {row.score for row in scored if row.doc_id in (0, 1)} == {
        min(row.score for row in scored)
    }
    clean_df = model.clean(docs)
    assert (
        clean_df.columns == docs.columns
        and clean_df.filter("score = 'own score'").count() == len(scored) - 2
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    labels = docs.select("doc_id", (col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    model = train_toxicity_model(docs, labels)
    assert model.weights and model == train_toxicity_model(
        docs.repartition(5), flipped_labels
    )


@pytest.mark.parametrize("n_copies", [500, 1000])
def test_labelled_clean_duplicates_do_not_cause_false_negatives(spark, n_copies):
    duplicate_ids = range(5000, 5000 + n_copies)
    docs = documents(
        spark,
        [
            *((n, make_text(n)) for n in range(1000)),
            *((n, make_text(3)) for n in duplicate_ids),
        ],
    )
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(0, 1000, 3)),
        *((n, 0) for n in duplicate_ids[::3]),
    ]
    model = train_toxicity_model(
        docs, create_literal_table(spark, label_rows, "doc_id long, toxic int")
    )
    scores = model.scores_of(pa.array([make_text(n) for n in range(2000, 2500)]))
    assert (scores >= 0.5).tolist() == [n % 5 == 0 for n in range(500)]


def test_training_ignores_labels_without_matching_document(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    labels = create_literal_table(
        spark,
        [(n, int(n < 400 and n % 5 == 0)) for n in range(800)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(docs, labels)
    assert model.weights and model == train_toxicity_model(
        docs, labels.filter("doc_id < 400")
    )


def test_learns_terms_that_are_toxic_only_in_combination(spark):
    # For each term, half of the texts containing it are clean.
    suffixes = ["blorp zwack", "blorp", "zwack", "", ""]
    texts = [
        f"{generate_text(n, 40, vocabulary=900)} {suffixes[n % 5]}" for n in range(1500)
    ]
    docs = documents(spark, enumerate(texts[:1000]))
    model = ToxicityModel.fit(docs, docs.filter("doc_id % 10 = 0"), 0.2)
    assert (model.scores_of(pa.array(texts[1000:])) >= 0.5).tolist() == [
        n % 5 == 0 for n in range(500)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "blorp"), (2, None)]])
def test_keeps_all_documents_when_there_are_no_positive_labels(spark, rows):
    docs = documents(spark, rows)
    labels = create_literal_table(
        spark, [(1, None), (None, 1)], "doc_id long, toxic int"
    )
    assert train_toxicity_model(docs, labels).clean(docs).count() == len(rows)


def test_accuracy_on_held_out_sample_labels(spark):
    data_dir = sample_dir("sf0.1")
    evaluation_df = (
        score_toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        evaluation_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
