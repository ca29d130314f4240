"""Tests for SCD Type 2 history: incremental loads, multi-run backfills and extract validation."""

import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillhouse.operators.history import HistorySpec, join_version_as_of
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.history_store import HistoryStore, RefusedExtract

SPEC = HistorySpec("id", ("city",))
SCHEMA = "id string, city string, note string"


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def store(spark, tmp_path):
    return HistoryStore(spark, str(tmp_path / "history"), SPEC)


def create_extract_df(spark, note, **cities):
    return create_local_dataframe(
        spark, [(key, city, note) for key, city in cities.items()], SCHEMA
    )


def test_tracks_updates_deletes_and_reinserts(spark, store):
    store.apply(
        create_extract_df(spark, "1st", same="a", moves="a", gone="a", blank="a"),
        day(1),
    )
    store.apply(
        create_extract_df(spark, "2nd", same="a", moves="b", blank=None, new="a"),
        day(2),
    )
    store.apply(
        create_extract_df(
            spark, "3rd", same="a", moves="a", gone="a", blank=None, new="a"
        ),
        day(3),
    )
    assert_rows_equal(
        store.read(),
        [
            ("same", "a", "1st", day(1), None),
            ("moves", "a", "1st", day(1), day(2)),
            ("moves", "b", "2nd", day(2), day(3)),
            ("moves", "a", "3rd", day(3), None),
            ("gone", "a", "1st", day(1), day(2)),
            ("gone", "a", "3rd", day(3), None),
            ("blank", "a", "1st", day(1), day(2)),
            ("blank", None, "2nd", day(2), None),
            ("new", "a", "2nd", day(2), None),
        ],
    )


def test_apply_is_idempotent_and_does_not_rewrite_closed_versions(spark, store):
    for run, city in enumerate("abc", 1):
        assert store.apply(create_extract_df(spark, "", only=city), day(run))
    latest = store.table.latest()
    assert not store.apply(create_extract_df(spark, "", only="other"), day(3))
    assert store.table.latest() == latest
    closed_partitions = {
        name: folder
        for name, folder in store.table.version(2).parts.items()
        if name != "open"
    }
    assert closed_partitions and closed_partitions.items() <= latest.parts.items()


@pytest.mark.parametrize(
    "keys, run",
    [(["a", "a"], 3), (["a", None], 3), (["a"], 1)],
    ids=["twice", "null", "old"],
)
def test_rejects_invalid_extracts(spark, store, keys, run):
    store.apply(create_extract_df(spark, "", a="x"), day(2))
    with pytest.raises(RefusedExtract):
        store.apply(
            create_local_dataframe(spark, [(key, "y", "") for key in keys], SCHEMA),
            day(run),
        )
    assert_rows_equal(store.read(), [("a", "x", "", day(2), None)])


def test_failed_write_preserves_existing_history(spark, store):
    store.apply(create_extract_df(spark, "", a="x"), day(1))
    city_expr = "if(id = 8, raise_error('lost'), 'y') AS city"
    failing_df = spark.range(9).selectExpr("string(id) AS id", city_expr, "'' AS note")
    with pytest.raises(PySparkException):
        store.apply(failing_df, day(2))
    assert store.last_run() == day(1)
    assert_rows_equal(store.read(), [("a", "x", "", day(1), None)])


def test_batch_backfill_matches_incremental_loads(spark, store, tmp_path):
    rng, runs = random.Random(5), range(1, 8)
    rows = [
        (f"k{key}", rng.choice(["a", "a", "a", "", None]), f"run {run}", day(run))
        for run in runs
        for key in range(40)
        if run != 5 and rng.random() < 0.8
    ]
    extracts_df = create_local_dataframe(spark, rows, f"{SCHEMA}, run_ts timestamp_ntz")
    for run in runs:
        store.apply(
            extracts_df.filter(F.dayofmonth("run_ts") == run).drop("run_ts"), day(run)
        )

    batch_store = HistoryStore(spark, str(tmp_path / "at-once"), SPEC)
    for batch in ([1, 2], [2, 3, 4, 5], [3], [6, 7]):
        runs_df = create_local_dataframe(
            spark, [(day(run),) for run in batch], "run_ts timestamp_ntz"
        )
        assert batch_store.extend(
            extracts_df.filter(F.dayofmonth("run_ts").isin(batch)), runs_df
        ) == (batch != [3])
    assert_rows_equal(batch_store.read(), store.read().collect())


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark):
    version_rows = [
        ("a", "x", day(2), day(4)),
        ("a", "y", day(4), day(5)),
        ("a", "z", day(7), None),
        ("b", "x", day(2), day(3)),
    ]
    versions_df = create_local_dataframe(
        spark,
        version_rows,
        "id string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    expected = [
        ("a", day(1), None, "z", "before_history"),
        ("a", day(2), "x", "z", "matched"),
        ("a", day(4), "y", "z", "matched"),
        ("a", day(5), None, "z", "deleted"),
        ("a", day(9), "z", "z", "matched"),
        ("a", None, None, "z", "no_time"),
        ("b", day(3), None, None, "deleted"),
        ("c", None, None, None, "unknown_key"),
    ]
    events_df = create_local_dataframe(
        spark, [row[:2] for row in expected], "id string, at timestamp_ntz"
    )
    joined_df = join_version_as_of(events_df, "at", versions_df, SPEC)
    assert_rows_equal(
        joined_df.select("id", "at", "version.city", "current.city", "match_status"),
        expected,
    )
