"""A Parquet-backed table that supports batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from moodmill import limits
from moodmill.sources.tables import write_parquet
from moodmill.sources.versions import VersionStore


class MergeTable:
    """A table containing the union of all merged batches, reduced by `resolve`.

    `resolve` deduplicates or aggregates rows that share a key. It must preserve the columns and
    return the same result when part of its input has already been resolved.

    Rewriting a large table for each small batch is too expensive, so segments are compacted like
    carries in a binary counter: the 1st merge writes its batch, the 2nd compacts its batch with
    the 1st, the 3rd writes its batch, and the 4th compacts everything. After n merges, a row has
    been rewritten at most log2(n) times and a read resolves O(log n) segments. Committed segments
    are immutable, so an interrupted merge leaves the table unchanged.

    A writer deletes its own segments `limits.GRACE_VERSIONS` merges after they were compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._resolve = resolve
        self._versions = VersionStore(spark, path)

    def merges(self) -> int:
        """Return the number of batches merged so far."""
        return self._versions.latest()

    def merge(self, batch: DataFrame) -> None:
        """Atomically upsert a batch."""
        version = self.merges() + 1
        to_compact = [
            v
            for v in _get_segment_versions(version - 1)
            if v not in _get_segment_versions(version)
        ]
        df = self._stored(to_compact).unionByName(batch.select(self._schema.names))
        write_parquet(
            self._resolve(df).select(self._schema.names), self._versions.begin(version)
        )
        self._versions.commit(version)
        oldest_readable = version - limits.GRACE_VERSIONS.of(self._spark)
        self._versions.retire(
            lambda v: v < oldest_readable
            and v not in _get_segment_versions(oldest_readable)
        )

    def merge_once(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently. The table must receive every batch of the stream."""
        if self.merges() <= batch_id:
            self.merge(batch)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by merges within the grace period."""
        segments = _get_segment_versions(self.merges())
        df = self._stored(segments)
        return self._resolve(df).select(self._schema.names) if len(segments) > 1 else df

    def superseded(self) -> list[str]:
        """List superseded segment directories that still exist, such as those from earlier runs."""
        latest = self.merges()
        stale_versions = [
            v
            for v in self._versions.numbers()
            if v < latest and v not in _get_segment_versions(latest)
        ]
        return [self._versions.path(version) for version in sorted(stale_versions)]

    def _stored(self, segments: list[int]) -> DataFrame:
        if not segments:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(columns).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._versions.path, segments)
        )


def _get_segment_versions(version: int) -> list[int]:
    """Return the segment versions covering the first `version` batches, e.g. [7, 6, 4] for 7."""
    segments = []
    while version:
        segments.append(version)
        version &= version - 1
    return segments
