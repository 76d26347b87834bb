"""Skew-aware many-to-one joins."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)

from txrisk.session import get_target_parallelism
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

# Hot keys are salted into buckets of about a quarter of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4

# Fraction of rows sampled to detect hot keys. Affects only partition balance, never the join result.
_SKEW_SAMPLE_FRACTION = 0.002

# Maximum on-disk bytes of the lookup table per hash join task. The in-memory size is several times larger.
_HASH_JOIN_BYTES_PER_TASK = 2**24


def _explain_cost(rows: DataFrame) -> str:
    return rows.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=rows
    ).first()[0]


def _parse_byte_size(size: str) -> float:
    """Parse a size from a Spark config or query plan into bytes: ``-1``, ``256k``, ``10485760b`` or ``1.5 MiB``."""
    amount, unit = re.fullmatch(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(amount) * 1024 ** " kmgtpe".index(unit or " ")


def _estimated_size_within(rows: DataFrame, max_bytes: float) -> bool:
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", _explain_cost(rows))
    return bool(size_match) and _parse_byte_size(size_match[1]) <= max_bytes


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialised table has a planner size estimate within the session's broadcast threshold."""
    return _estimated_size_within(
        rows,
        _parse_byte_size(
            rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        ),
    )


def _fits_hash_join(rows: DataFrame) -> bool:
    return _estimated_size_within(
        rows,
        _HASH_JOIN_BYTES_PER_TASK
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialised lookup table with one row per join key.

    A small lookup table is broadcast. If only ``rows`` is small, the lookup table is first filtered to the matching
    keys and broadcast if it then fits. Otherwise both sides are shuffled, and each hot key is salted in proportion
    to its row count.

    ``how`` is inner, left, left_semi or left_anti. ``key_counts`` (the join keys and ``row_count``) supplies
    precomputed counts for hot key detection; without it ``rows`` is sampled. ``hashed`` avoids a sort by using a
    shuffle hash join, provided each partition of the lookup table fits in memory.
    """
    keys = list(keys)
    if not fits_broadcast(lookup) and fits_broadcast(rows):
        lookup = materialise(
            lookup.join(broadcast(rows.select(*keys).distinct()), keys, "left_semi")
        )
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)

    if key_counts is None:
        sampled_keys = rows.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0)
        key_counts = sampled_keys.groupBy(*keys).agg(count("*").alias("row_count"))
    hot_keys = _hot_keys(key_counts, keys)
    join_fn = _hash_join if hashed and _fits_hash_join(lookup) else DataFrame.join
    if not hot_keys:
        return join_fn(rows, lookup, keys, how)

    salt_buckets_df = broadcast(
        create_small_table(rows.sparkSession, hot_keys, "_key_hash bigint, _slices int")
    )
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            salt_buckets_df, xxhash64(*keys) == col("_key_hash"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_slices")

    salted_rows = add_salt(rows, (_stable_row_position(rows) % num_buckets).cast("int"))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return join_fn(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _hash_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(lookup.hint("shuffle_hash"), keys, how)


def _stable_row_position(rows: DataFrame) -> Column:
    """Return a row position that is stable across task retries. Unlike a hash, it can distinguish duplicate rows.

    Rows read directly from files have a deterministic order. After a shuffle only the partition ID is stable.
    """
    plan = _explain_cost(rows)
    if "FileScan" in plan and not re.search("Exchange|ExistingRDD", plan):
        return spark_partition_id() + monotonically_increasing_id()
    return spark_partition_id()


def _hot_keys(key_counts: DataFrame, keys: list[str]) -> list:
    """Collect the hash and salt bucket count of each key that needs more than one bucket.

    The result size is bounded by the total number of buckets.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_target_parallelism(
        key_counts.sparkSession
    )
    total_rows = key_counts.agg(F.sum("row_count")).scalar()
    num_buckets = ceil(try_divide("row_count", total_rows) * total_buckets).cast("int")
    return (
        key_counts.select(xxhash64(*keys), num_buckets.alias("slices"))
        .filter("slices > 1")
        .collect()
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``aggregates``, which has one row per ``by`` group, to every row in that group.

    Without ``by``, ``aggregates`` has at most one row and is added as a scalar subquery to avoid a join.
    """
    if by:
        return lookup_join(rows, materialise(aggregates), by, "left")
    nested_df = rows.withColumn(
        "_values", aggregates.select(struct(*aggregates.columns)).scalar()
    )
    return nested_df.select("*", "_values.*").drop("_values")
