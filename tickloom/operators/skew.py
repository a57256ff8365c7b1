"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import task_count

# Overrides the number of rows above which a key is hot.
HOT_ROWS_SETTING = "spark.tickloom.hotKeyRows"
# The maximum measured size, in bytes, for broadcasting a whole table.
BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A key is hot if its row count exceeds the average rows per core, clamped to these bounds.
_MIN_HOT_ROWS = 100_000
_MAX_COLD_ROWS = 4_000_000
# The threshold is raised as needed to cap the number of hot keys, regardless of data size.
_MAX_HOT_KEYS = 16_384
# The minimum expected number of sampled rows for a key at the hot threshold.
_SAMPLED_ROWS = 64
# Hot string keys of at most this many bytes are matched by value, which allows predicate pushdown.
_MAX_NAME_LENGTH = 64


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` with more than about ``limit`` rows, identified by hash or by string value (``names``).

    ``total`` is the estimated row count across all keys, or 0 if there are too few rows for any key to be hot.
    These are sample-based estimates, so use them only for partitioning decisions, never to compute results.
    """

    key: Sequence[str]
    hashes: list[int]
    limit: float
    names: list[str | None]
    total: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        id_cols: Sequence[str] = (),
        most_cold: int = _MAX_COLD_ROWS,
    ) -> "HotKeys":
        """Detect hot keys eagerly in one pass. If ``id_cols`` is given, rows with the same key and ID count once."""
        spark = df.sparkSession
        override = spark.conf.get(HOT_ROWS_SETTING, None)
        min_threshold, max_threshold = (
            (int(override), int(override))
            if override
            else (min(_MIN_HOT_ROWS, most_cold), most_cold)
        )
        fraction = min(1.0, _SAMPLED_ROWS / min_threshold)
        row_id = (
            F.xxhash64(*key_cols, *id_cols)
            if id_cols
            else F.monotonically_increasing_id()
        )
        key_value = F.lit(None).cast("string")
        if len(key_cols) == 1 and dict(df.dtypes)[key_cols[0]] == "string":
            key_value = F.when(
                F.octet_length(key_cols[0]) <= _MAX_NAME_LENGTH, F.col(key_cols[0])
            )
        sample_df = sample_by_hash(
            df.select(
                _key_hash(key_cols).alias("hash"),
                key_value.alias("name"),
                row_id.alias("id"),
            ),
            fraction,
        )
        # The empty grouping set adds a grand total row with a null hash.
        counts = sample_df.groupingSets([["hash", "name"], []], "hash", "name")
        counts = counts.agg(
            (F.approx_count_distinct("id", 0.1) / fraction).alias("rows")
        )
        top_keys_df = (
            counts.where(F.col("rows") > min_threshold)
            .orderBy(F.desc("rows"))
            .limit(_MAX_HOT_KEYS + 1)
        )
        candidates = top_keys_df.agg(
            F.collect_list(F.struct("hash", "name", "rows"))
        ).collect()[0][0]
        row_counts = {
            (key_hash, key_value): row_count
            for key_hash, key_value, row_count in candidates
        }

        total_rows = row_counts.pop((None, None), 0)
        threshold = max(
            min_threshold,
            min(total_rows / spark.sparkContext.defaultParallelism, max_threshold),
            total_rows / _MAX_HOT_KEYS,
        )
        hot_keys = [
            candidate
            for candidate, row_count in row_counts.items()
            if row_count > threshold
        ]
        return cls(
            key_cols,
            [key_hash for key_hash, _ in hot_keys],
            threshold,
            [key_value for _, key_value in hot_keys],
            total_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate for rows with a hot key. Hash collisions cause harmless false positives."""
        if self.names and None not in self.names:
            return F.col(self.key[0]).isNotNull() & F.col(self.key[0]).isin(self.names)
        return _key_hash(self.key).isin(self.hashes)


def sample_by_hash(df: DataFrame, fraction: float) -> DataFrame:
    """Sample a fraction of the distinct rows, keeping their duplicates. Duplicated rows are no likelier to be picked."""
    return df.where(
        F.shiftrightunsigned(F.xxhash64(*df.columns), 11) < fraction * 2**53
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a possibly skewed ``df`` with ``lookup_df``, which must have at most one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise only its hot-key rows
    are broadcast, and the remaining, evenly distributed rows use a shuffle join.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    is_hot = HotKeys.of(df, join_keys).match()
    hot_df = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), join_keys, "left"
    )
    return hot_df.unionByName(df.where(~is_hot).join(lookup_df, join_keys, "left"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Like ``lookup_join``, for a large lookup table that is expensive to compute. Salts hot keys by ``id_col``."""
    hot_keys = HotKeys.of(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), "left")
    num_salts = F.when(hot_keys.match(), task_count(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(id_col), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Semi-join on the key hashes of ``keys_df`` if they fit in a broadcast, else keep all rows. May keep extra rows."""
    hashes_df = keys_df.select(_key_hash(key_cols).alias("_hash"))
    if not fits_broadcast(hashes_df):
        return df
    return df.join(
        F.broadcast(hashes_df), _key_hash(key_cols) == F.col("_hash"), "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Eagerly check ``df`` against the broadcast limit. Measures it as JSON, which overestimates the broadcast size."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= max_bytes


def _key_hash(key_cols: Sequence[str]) -> Column:
    return F.xxhash64(*key_cols) if key_cols else F.lit(0).cast("bigint")
