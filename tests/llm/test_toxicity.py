"""Tests for the toxicity classifier on held-out and edge-case documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    INSULTS,
    random_article,
    create_documents_df,
    random_toxic_article,
    edge_case_documents,
    random_sentence,
)
from tests.support import assert_rows_equal
from tillhouse.llm.toxicity import GramFeatures, drop_toxic, fit_toxicity

SCHEMA = "doc_id long, text string, label int"


def labelled(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    return [
        (
            (doc_id, random_article(rng), 0)
            if doc_id % 5
            else (doc_id, random_toxic_article(rng), 1)
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_documents_df(spark, labelled(seed=1, count=300), SCHEMA)
    return fit_toxicity(train_df, train_df)


def test_drops_only_toxic_documents_from_held_out_set(spark, model):
    rows = labelled(seed=2, count=100)
    held_out_df = create_documents_df(spark, rows, SCHEMA)
    filtered_df = drop_toxic(held_out_df, model, threshold=0.3)
    assert filtered_df.columns == held_out_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, is_toxic in rows if not is_toxic],
    )


def test_selects_only_discriminative_ngrams_as_features():
    buckets, toxic_counts, clean_counts = np.array(
        [[9, 3, 5, 7], [40, 0, 100, 1], [0, 400, 900, 0]]
    )
    features = GramFeatures.from_counts(buckets, toxic_counts, clean_counts)
    assert features.buckets.tolist() == [3, 9]
    assert features.ratios[0] < 0 < features.ratios[1]


def test_detects_uppercase_insults_at_end_of_long_text(model):
    long_text = random_sentence(random.Random(3), 100_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} {' '.join(INSULTS).upper()}"])
    )
    assert clean_score < 0.3 < toxic_score


def test_long_text_downweights_weak_ngrams_but_retains_strongest(model):
    texts = pa.array([INSULTS[0], INSULTS[0] + " " * 1_000_000])
    strongest_feature = model.features.of(texts)[1][0]
    ratios = np.where(np.arange(len(model.weights)) == strongest_feature, 5.0, 1.0)
    text_indices, _, values = GramFeatures(model.features.buckets, ratios).of(texts)
    retained_fractions = values[text_indices == 1] / values[text_indices == 0]
    assert retained_fractions[0] > 0.2 and retained_fractions[1:].max() < 0.02


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["nincom", "", "poop", "n", "umbskull dunderhead"]
    assert model.probabilities(pa.array(texts)).tolist() == [
        model.probabilities(pa.array([text]))[0] for text in texts
    ]


def test_score_is_invariant_to_word_order_and_whitespace_type(model):
    words = [*random_sentence(random.Random(4), 30).split(), INSULTS[0]]
    scores = model.probabilities(
        pa.array([" ".join(words), "\t".join(words), "\n".join(reversed(words))])
    )
    assert len(set(scores)) == 1


def test_scores_all_edge_case_documents(spark, model):
    scores = (
        create_documents_df(spark, edge_case_documents())
        .select("doc_id", model.score())
        .collect()
    )
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert drop_toxic(create_documents_df(spark, []), model, 0.3).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, "harmless", 0), (2, None, 0), (3, "unlabelled", None)]]
)
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    train_df = create_documents_df(spark, rows, SCHEMA)
    assert fit_toxicity(train_df, train_df).probabilities(
        pa.array(["", INSULTS[0]])
    ).tolist() == [0, 0]
