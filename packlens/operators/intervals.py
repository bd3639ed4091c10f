"""Interval joins on audio timestamps or text offsets.

Both sides are bucketed by position and joined on document and bucket, so each position is compared only with
nearby intervals rather than every interval in its document. Hot document and bucket keys are also salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.skew import salted_join
from packlens.sources.scratch import materialize

# Moving away from 0, each bucket is about 1/N wider than the previous one, where N is this value. Even an
# interval with a corrupt end position therefore spans only a few thousand buckets.
_BUCKET_GROWTH_FACTOR = 256


def _bucket(position: Column, width: int) -> Column:
    return F.floor(
        F.log1p(F.greatest(position, F.lit(0)) / (width * _BUCKET_GROWTH_FACTOR))
        * _BUCKET_GROWTH_FACTOR
    )


def _bucket_range(first: Column, last: Column, width: int) -> Column:
    return F.when(
        first <= last, F.sequence(_bucket(first, width), _bucket(last, width))
    )


@dataclass(frozen=True)
class BucketedIntervals:
    """Intervals grouped by document and by the buckets they overlap.

    Lookups add ``matches``, a sorted array of structs holding the interval columns. ``id_columns`` identify the
    input rows and are used to salt hot buckets. Pass ``may_repeat=False`` to avoid a shuffle when the input is
    already deduplicated.
    """

    buckets: DataFrame
    width: int

    @classmethod
    def of(cls, intervals: DataFrame, width: int) -> "BucketedIntervals":
        """Bucket intervals that have a ``doc_id`` and inclusive ``first`` and ``last`` bounds.

        ``width`` is the bucket size near 0, ideally a few times the typical interval length.
        """
        record = F.struct(*(name for name in intervals.columns if name != "doc_id"))
        exploded_df = intervals.withColumn(
            "_bucket", F.explode(_bucket_range(F.col("first"), F.col("last"), width))
        )
        candidates = F.sort_array(F.collect_list(record)).alias("_nearby")
        return cls(exploded_df.groupBy("doc_id", "_bucket").agg(candidates), width)

    def materialized(self) -> "BucketedIntervals":
        """Return a copy with the buckets materialized for reuse across lookups."""
        return BucketedIntervals(materialize(self.buckets), self.width)

    def _with_nearby(
        self, df: DataFrame, bucket: Column, id_columns: Sequence[str], may_repeat: bool
    ) -> DataFrame:
        # Detect hot buckets before deduplication to avoid shuffling the rows a second time.
        probe_df = (df.distinct() if may_repeat else df).withColumn("_bucket", bucket)
        profile_df = df.withColumn("_bucket", bucket)
        joined_df = salted_join(
            probe_df,
            self.buckets,
            ["doc_id", "_bucket"],
            "left",
            id_columns,
            profile_df,
        )
        return joined_df.withColumn("_nearby", F.coalesce("_nearby", F.array()))

    def covering(
        self,
        points: DataFrame,
        position: Column,
        id_columns: Sequence[str],
        may_repeat: bool = True,
    ) -> DataFrame:
        """Match each distinct point with the intervals in its document that contain its position."""
        joined_df = self._with_nearby(
            points, _bucket(position, self.width), id_columns, may_repeat
        )
        matches = F.filter(
            "_nearby",
            lambda interval: position.between(interval["first"], interval["last"]),
        )
        return joined_df.select(*points.columns, matches.alias("matches"))

    def overlapping(
        self,
        ranges: DataFrame,
        first: Column,
        last: Column,
        id_columns: Sequence[str],
        may_repeat: bool = True,
    ) -> DataFrame:
        """Match each distinct row with the intervals that overlap its inclusive range from ``first`` to ``last``."""

        def overlap_starts_in_bucket(interval: Column) -> Column:
            start = F.greatest(first, interval["first"])
            return (start <= F.least(last, interval["last"])) & (
                _bucket(start, self.width) == F.col("_bucket")
            )

        joined_df = self._with_nearby(
            ranges,
            F.explode_outer(_bucket_range(first, last, self.width)),
            id_columns,
            may_repeat,
        )
        matches = F.sort_array(
            F.flatten(F.collect_list(F.filter("_nearby", overlap_starts_in_bucket)))
        )
        return joined_df.groupBy(*ranges.columns).agg(matches.alias("matches"))
