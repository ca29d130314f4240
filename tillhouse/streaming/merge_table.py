"""Merge-on-read tables with exactly-once micro-batch writes whose cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_to_batch_keys
from tillhouse.sources.versioned import TableVersion, VersionedTable

FAN_IN = 8
BUCKET_ROWS = 250_000

MergeFunction = Callable[[DataFrame], DataFrame]


class MergeTable:
    """A table that upserts rows by writing each batch as a separate segment and applying ``merge`` on read.

    ``merge`` reduces rows to one per key and must be idempotent, associative and commutative. If it is omitted,
    batches are appended. Once a tier accumulates ``fan_in`` segments, they are compacted into one segment in the
    next tier, so segment count and write amplification grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: MergeFunction = lambda df: df,
        fan_in: int = FAN_IN,
    ):
        self.table = VersionedTable(spark, root)
        self.merge = merge
        self.fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self.table.current()
        df = self.table.read(version)
        return self.merge(df) if len(version.parts) > 1 else df

    def has_taken(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        version = self.table.latest()
        return version is not None and version.notes["batch_id"] >= batch_id

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch atomically. Replaying a committed batch after a restart is a no-op."""
        if self.has_taken(batch_id):
            # Upstream stateful operators only commit their state when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        version = self.table.latest()
        tier, parts_to_compact = self._next_tier(version)
        if parts_to_compact:
            df = self.table.read(version, parts_to_compact).unionByName(df)
        part = self._part(f"{tier}-{batch_id}", df)
        metadata = {"batch_id": batch_id}
        self.table.commit(
            version,
            self.merge(df),
            part,
            parts_to_compact,
            metadata,
            gather_parts=isinstance(part, Column),
        )

    def _part(self, segment: str, df: DataFrame) -> Column | str:
        """Return the part name for each row of a new segment: the segment name plus an optional ``.<suffix>``."""
        return segment

    def _next_tier(self, version: TableVersion | None) -> tuple[int, list[str]]:
        """Return the lowest tier with room for another segment, and the parts to compact from the full tiers below."""
        tier, parts_to_compact = 0, []
        while version:
            tier_parts = [part for part in version.parts if part.startswith(f"{tier}-")]
            if len({part.partition(".")[0] for part in tier_parts}) + 1 < self.fan_in:
                break
            parts_to_compact += tier_parts
            tier += 1
        return tier, parts_to_compact


class KeyedMergeTable(MergeTable):
    """A merge table whose segments are hash-partitioned by ``key`` into buckets of about ``bucket_rows`` rows.

    A lookup reads only the buckets for the batch's keys: one per key per segment, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: MergeFunction,
        key: Sequence[str],
        bucket_rows: int = BUCKET_ROWS,
    ):
        super().__init__(spark, root, merge)
        self.key = key
        self.bucket_rows = bucket_rows

    def read_matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``batch_df``, which must have the table's schema."""
        version = self.table.latest()
        if not (version and version.parts):
            return batch_df.limit(0)
        bucket_counts = {int(part.rpartition("-of-")[2]) for part in version.parts}
        buckets_df = batch_df.select(
            F.explode(F.array(*map(self._bucket, bucket_counts)))
        ).distinct()
        buckets_to_read = {bucket for (bucket,) in buckets_df.collect()}
        existing_df = self.table.read(
            version,
            {
                part
                for part in version.parts
                if part.partition(".")[2] in buckets_to_read
            },
        )
        return self.merge(filter_to_batch_keys(existing_df, batch_df, self.key))

    def _part(self, segment: str, df: DataFrame) -> Column:
        return F.concat(
            F.lit(f"{segment}."), self._bucket(df.count() // self.bucket_rows + 1)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(*self.key), F.lit(num_buckets)).cast("string"),
            F.lit(f"-of-{num_buckets}"),
        )
