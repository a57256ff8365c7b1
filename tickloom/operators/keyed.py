"""Deduplicate and merge a write log into one row per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.skew import HotKeys

_COMBINERS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class UpsertSpec:
    """Rules for merging a key's writes into one row.

    Attributes:
        key: the columns that identify a row.
        version: the columns that order writes; the highest version wins.
        combine: columns to aggregate with 'sum', 'min' or 'max' over all the key's writes instead.
    """

    key: Sequence[str]
    version: Sequence[str]
    combine: Mapping[str, str] = field(default_factory=dict)

    def settle(self, writes: DataFrame) -> DataFrame:
        """Merge writes into one row per key, with a map-side reduction before the shuffle."""
        if not self.combine:
            return last_write_wins(writes, self.key, self.version)
        aggregates = [
            self._aggregate(name).alias(name)
            for name in writes.columns
            if name not in self.key
        ]
        return (
            writes.groupBy(*_most_selective_first(self.key))
            .agg(*aggregates)
            .select(*writes.columns)
        )

    def settle_hot_keys(self, writes: DataFrame) -> DataFrame:
        """Pre-aggregate each hot key (too many writes for one task) into one row, leaving other writes unchanged."""
        hot = HotKeys.of(writes, self.key)
        return (
            writes.where(~hot.match()).unionByName(
                self.settle(writes.where(hot.match()))
            )
            if hot
            else writes
        )

    def settle_in_order(self, writes: DataFrame, **overrides: Column) -> DataFrame:
        """Merge ``writes``, which must have no hot keys, into one row per key, globally sorted by key.

        The merge and sort share one shuffle. Range partitioning keeps a symbol's rows contiguous while spreading a
        high-volume symbol over many tasks. Column ``overrides`` are applied first, using windows over the key.
        """
        newest_first = Window.partitionBy(*self.key).orderBy(
            *map(F.desc, self.version or self.key)
        )
        key_window = newest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        combined = {
            name: self._aggregate(name).over(key_window) for name in self.combine
        }
        row_num = F.row_number().over(newest_first)
        ranked = (
            writes.repartitionByRange(*self.key)
            .withColumns(overrides)
            .withColumns(combined | {"_age": row_num})
        )
        return (
            ranked.where(F.col("_age") == 1)
            .drop("_age")
            .sortWithinPartitions(*self.key)
        )

    def _aggregate(self, name: str) -> Column:
        return (
            _COMBINERS[self.combine[name]](name)
            if name in self.combine
            else F.max_by(name, sort_key(self.version))
        )


def last_write_wins(
    writes: DataFrame, key: Sequence[str], version: Sequence[str], keep: int = 1
) -> DataFrame:
    """Return the ``keep`` complete rows with the highest ``version`` per ``key``. Null versions rank lowest.

    Spark applies the limit within each task first, so hot keys are reduced before the shuffle.
    """
    newest_first = Window.partitionBy(*_most_selective_first(key)).orderBy(
        *map(F.desc, version)
    )
    return (
        writes.withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") <= keep)
        .drop("_age")
    )


def sort_key(order: Sequence[str]) -> Column:
    """Return a single expression that sorts the same way as the ``order`` columns."""
    # A numeric column allows hash aggregation, whereas a struct forces sort-based aggregation.
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def _most_selective_first(key: Sequence[str]) -> list[str]:
    """Reverse a (symbol, ..., time) key, since sorting is much faster with a high-cardinality leading column."""
    return list(reversed(key))
