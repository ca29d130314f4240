"""Tests for winnowing and benchmark contamination detection, checked against a brute-force reference."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.winnowing import HashedWords

WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
ITEM_SCHEMA = "item_id long, text string"

_rng = random.Random(1)
QUESTION = random_sentence(_rng, 30).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[15:27])),
    (3, "It's 3.14"),
    (4, "solitary"),
    (5, "ha " * 12),
    (None, "nameless item"),
    (6, None),
    (7, "?!"),
]
DOCUMENTS = [
    *edge_case_documents(),
    *(
        (
            100 + start,
            f"{random_sentence(_rng, start)} {' '.join(QUESTION[start : start + 10])}",
        )
        for start in range(21)
    ),
    (200, " ".join(QUESTION[3:12])),
    (201, " ".join(QUESTION[12:20])),
    (202, " --\n".join(QUESTION).replace("a", "A")),
    (
        203,
        f"{' '.join(QUESTION[:11])} gap {' '.join(QUESTION[:10])}, Solitary solitaryish",
    ),
    (204, "ha " * 1000),
    (205, "A nameless item."),
    (205, "Nothing here."),
    (None, "solitary"),
]


def reference_contamination(text: str | None, window_words: int) -> tuple:
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = split_words(item_text, WORD_PATTERN)
        width = min(len(item_words), window_words)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids - {None}),
        [(run[0][1], run[-1][1] + 1) for run in runs],
    )


@pytest.mark.parametrize(
    "rule",
    [
        MatchConfig(),
        MatchConfig(gram_words=1, bitmap_bits=4),
        MatchConfig(3, gram_words=3),
    ],
)
def test_find_contamination_matches_brute_force(spark, rule):
    result_df = find_contamination(
        create_documents_df(spark, DOCUMENTS),
        create_documents_df(spark, ITEMS, ITEM_SCHEMA),
        rule,
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *reference_contamination(text, rule.window_words))
            for doc_id, text in DOCUMENTS
        ],
    )


def test_drops_only_contaminated_rows_with_auto_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = create_documents_df(spark, DOCUMENTS)
    clean_df = drop_contaminated(
        documents_df, create_documents_df(spark, ITEMS, ITEM_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in DOCUMENTS if not reference_contamination(row[1], 10)[1]],
    )


def test_winnowing_keeps_about_one_third_of_fingerprints():
    words = HashedWords(pa.array([random_sentence(random.Random(2), 9_000)]))
    assert 2_700 < len(words.winnow(10, 6).fingerprints) < 3_300


def test_handles_empty_documents_or_benchmark(spark):
    documents_df = create_documents_df(spark, [(1, "two words")])
    benchmark_df = create_documents_df(spark, ITEMS, ITEM_SCHEMA)
    assert_rows_equal(
        find_contamination(documents_df, benchmark_df.limit(0)), [(1, 2, 0, [], [])]
    )
    assert find_contamination(documents_df.limit(0), benchmark_df).isEmpty()
