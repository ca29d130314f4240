"""Tests for URL rules, Markov models (against a reference) and held-out classification. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal, executed_plan
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tillhouse.llm.url_markov import ALPHABET_SIZE, count_contexts, with_log_ratios
from tillhouse.runtime import create_local_dataframe

SCHEMA = "page_id long, url string"
RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "tied.test"),
    UrlRule(BLOCK, "tied.test"),
]
RULE_CASES = [
    (
        "https://A.Example.COM/en/X?q=/fr/#top",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?next=http://example.com/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("://É.test/a\nb", "É.test", "/a\nb", None, None),
    (
        "ftp://tied.test/" + "x" * 50_000,
        "tied.test",
        "/" + "x" * 50_000,
        "tied.test",
        BLOCK,
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_documents_df(
        spark, [(None, url) for url, *_ in RULE_CASES], SCHEMA
    )
    assert_rows_equal(apply_rules(pages_df, RULES).drop("page_id"), RULE_CASES)


def test_log_ratios_match_reference_witten_bell_models(spark):
    rng, order, min_count = random.Random(1), 2, 4
    examples = [
        ("".join(rng.choices("abc/" if accepted else "bcd.", k=8)), accepted)
        for accepted in (True, False) * 10
    ]
    eval_texts = ["", "abca/", "dd.zb", examples[0][0]]

    def extract_transitions(text: str) -> list[tuple[list[str], str]]:
        padded = " " * order + text + " "
        positions = range(order, len(padded))
        return [
            ([padded[pos - depth : pos] for depth in range(order + 1)], padded[pos])
            for pos in positions
        ]

    transition_counts = defaultdict(Counter)
    for text, accepted in examples:
        for contexts, character in extract_transitions(text):
            for context in contexts:
                transition_counts[accepted, context][character] += 1

    def estimate_probability(
        accepted: bool, contexts: list[str], character: str
    ) -> float:
        estimate = 1 / ALPHABET_SIZE
        for context in contexts:
            counts = transition_counts[accepted, context]
            if (
                counts
                and counts.total() + transition_counts[not accepted, context].total()
                >= min_count
            ):
                estimate = (counts[character] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    def compute_log_ratio(text: str) -> float:
        ratios = [
            math.log(
                estimate_probability(True, *transition)
                / estimate_probability(False, *transition)
            )
            for transition in extract_transitions(text)
        ]
        return sum(ratios) / len(ratios)

    contexts = count_contexts(
        create_local_dataframe(spark, examples, "spelling string, accepted boolean"),
        order,
        min_count,
    )
    actual_df = with_log_ratios(
        create_local_dataframe(spark, zip(eval_texts), "spelling string"),
        contexts,
        order,
    )
    assert dict(actual_df.collect()) == pytest.approx(
        {eval_text: compute_log_ratio(eval_text) for eval_text in eval_texts}, abs=1e-5
    )


def test_model_trained_on_rule_labels_classifies_unmatched_urls(spark):
    rng = random.Random(2)

    def generate_urls(domain: str, topics: list[str], count: int) -> list[str]:
        return [
            f"https://{'-'.join(rng.choices(topics, k=3))}.{domain}/{rng.randrange(99)}"
            for _ in range(count)
        ]

    allowed_topics = ["library", "science", "museum", "garden", "recipes"]
    blocked_topics = ["casino", "jackpot", "bets", "pills", "win"]
    expected = [
        (url, ALLOW)
        for url in generate_urls("good.test", allowed_topics, 200)
        + generate_urls("other.test", allowed_topics, 20)
    ]
    expected += [
        (url, BLOCK)
        for url in generate_urls("bad.test", blocked_topics, 200)
        + generate_urls("other.test", blocked_topics, 20)
    ]
    expected += [("https://casino-bets.good.test/", ALLOW)]
    pages_df = create_documents_df(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(expected)], SCHEMA
    )
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    model = fit_url_model(apply_rules(pages_df, rules))
    classified_df = classify_urls(pages_df, rules, model)
    assert_rows_equal(classified_df.select("url", "verdict"), expected)
    assert model.slope > 1 and not any(
        node in executed_plan(classified_df) for node in ("Python", "Arrow", "Pandas")
    )

    edge_case_rows = classify_urls(
        create_documents_df(spark, [(None, url) for url, *_ in RULE_CASES], SCHEMA),
        [],
        model,
    ).collect()
    assert len(edge_case_rows) == len(RULE_CASES) and all(
        (row.accept_probability >= 0.5) == (row.verdict == ALLOW)
        for row in edge_case_rows
    )


def test_allows_unmatched_urls_without_training_examples(spark):
    pages_df = create_documents_df(spark, [(1, "http://a.test/")], SCHEMA)
    model = fit_url_model(apply_rules(pages_df.limit(0), RULES))
    assert_rows_equal(
        classify_urls(pages_df, RULES, model).select("verdict", "accept_probability"),
        [(ALLOW, 0.5)],
    )
    assert classify_urls(pages_df.limit(0), RULES, model).isEmpty()
