"""Tests for the language model: exact counts, normalized probabilities and improved scores on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, edge_case_documents, split_words
from tests.support import assert_rows_equal
from tillhouse.llm.language_model import Training, fit_language_model
from tillhouse.llm.maxent import OUTPUTS, Tokens


def make_patterned_documents(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate texts with deterministic bigram (previous word) and skip-gram (two words back) dependencies."""
    rng = random.Random(seed)

    def make_phrase() -> str:
        bigram_id, skipgram_id, filler_id = (rng.randrange(12) for _ in range(3))
        return f"first{bigram_id} second{bigram_id} open{skipgram_id} filler{filler_id} close{skipgram_id}"

    return [
        (doc_id, " ".join(make_phrase() for _ in range(10))) for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(spark, make_patterned_documents(seed=1, count=400)),
        Training(tokens_per_task=1_000),
    )


@pytest.mark.parametrize("lexicon_size", [0, 20, 1 << 20])
def test_counts_and_base_scores_are_exact_for_any_lexicon_size(spark, lexicon_size):
    train_rows = edge_case_documents()[1:9]
    test_rows = edge_case_documents()
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), ""]
    )

    def reference_score(text: str | None) -> tuple[int, int, float]:
        frequencies = [counts[token] for token in [*split_words(text), ""]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return len(frequencies), sum(count > 0 for count in frequencies), base_score

    # With a learning rate of 0 the model remains a unigram model, differing from the baseline only in unknown tokens.
    model = fit_language_model(
        create_documents_df(spark, train_rows),
        Training(steps=1, rate=0, lexicon_size=lexicon_size),
    )
    scores_df = model.score(create_documents_df(spark, test_rows))
    assert (
        len(model.lexicon.hashes) <= lexicon_size
        and model.train_tokens == counts.total()
    )
    assert_rows_equal(
        scores_df.drop("score"),
        [(doc_id, *reference_score(text)) for doc_id, text in test_rows],
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-3)
        for row in scores_df.collect()
    )


def test_output_probabilities_sum_to_one(model):
    token_ids = np.array([[300, 301, 302, output] for output in range(OUTPUTS)]).ravel()
    log_probs = model.maxent.log10_probabilities(
        Tokens(token_ids, token_ids, np.arange(OUTPUTS + 1) * 4)
    )
    assert np.sum(10 ** log_probs[3::4]) == pytest.approx(1, abs=1e-4)


def test_learns_bigram_and_skipgram_contexts(spark, model):
    held_out_rows = model.score(
        create_documents_df(spark, make_patterned_documents(seed=2, count=30))
    ).collect()
    assert all(0.6 * row.base_score < row.score < 0 for row in held_out_rows)
    texts = [
        f"first1 second{bigram_id} open2 filler3 close{skipgram_id}"
        for bigram_id, skipgram_id in ((1, 2), (5, 2), (1, 5))
    ]
    scores_df = model.score(create_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    correct_score, wrong_bigram_score, wrong_skipgram_score = (
        row.score for row in scores_df.collect()
    )
    assert correct_score > max(wrong_bigram_score, wrong_skipgram_score) + 1


def test_model_is_independent_of_task_count(spark, model):
    single_task_model = fit_language_model(
        create_documents_df(
            spark, make_patterned_documents(seed=1, count=400)
        ).coalesce(1)
    )
    assert (
        np.mean(
            np.isclose(single_task_model.maxent.weights, model.maxent.weights)[
                model.maxent.weights != 0
            ]
        )
        > 0.99
    )


def test_handles_empty_training_or_scoring_input(spark, model):
    untrained_model = fit_language_model(
        create_documents_df(spark, []), Training(steps=1)
    )
    (row,) = untrained_model.score(
        create_documents_df(spark, [(1, "two words")])
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(create_documents_df(spark, [])).isEmpty()
