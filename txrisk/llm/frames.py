"""DataFrame helpers shared by the operators. All are robust to key skew."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from txrisk.session import get_target_parallelism
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

_SALTS_PER_TASK = 2


def pack_columns(input_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the original columns in a ``_row`` struct to avoid intermediate name collisions."""
    return input_df.select(F.struct("*").alias("_row"), *columns)


def unpack_columns(packed_df: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Restore the original columns from ``_row`` and add the output columns, replacing same-named ones in place."""
    outputs = {name: col(name) for name in names} | computed
    original_names = packed_df.schema["_row"].dataType.names
    restored_columns = [
        outputs.pop(name.lower(), col("_row")[name]).alias(name)
        for name in original_names
    ]
    return packed_df.select(
        *restored_columns, *[column.alias(name) for name, column in outputs.items()]
    )


def with_struct_fields(input_df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    with_struct = input_df.withColumn("_fields", struct)
    names = with_struct.schema["_fields"].dataType.names
    return with_struct.withColumns({name: col("_fields")[name] for name in names}).drop(
        "_fields"
    )


def shuffle_hash_join(
    docs: DataFrame,
    results: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join wide document rows to their computed results with a shuffle hash join.

    The results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), list(on), how)


def _with_salt(input_df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = _SALTS_PER_TASK * get_target_parallelism(input_df.sparkSession)
    return input_df.withColumn(
        "_slice", pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting ``left`` with a hash of ``salt_by`` to spread skewed keys across tasks.

    Rows of ``right`` are replicated only for the salt values that occur with their join key.
    """
    salted = _with_salt(left, salt_by)
    replicated = salted.select(key, "_slice").distinct().join(right, key)
    return salted.join(replicated, [key, "_slice"], how).drop("_slice")


def with_group_aggregates(
    input_df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add window-style aggregates over each non-null ``key``, salted so that no task processes a whole group.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own partial results
    (``sum``, ``min`` or ``max``).
    """
    salted = _with_salt(input_df, salt_by)
    partial_aggs = salted.groupBy(key, "_slice").agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()]
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "_slice"]).drop("_slice")


def with_row_numbers(
    input_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, zero-based ``row_no`` to a materialised table, sorting each range partition separately."""
    partitioned = input_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "row_no": monotonically_increasing_id(),
    }
    with_ids = materialise(partitioned.withColumns(id_columns))

    # Collects only one row per shuffle partition, regardless of the table size.
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min("row_no"), count("*")).collect()
    )
    start_rows = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start_row - min_id)
        for (partition_id, min_id, _), start_row in zip(partition_stats, start_rows)
    ]
    with_offsets = with_ids.join(
        broadcast(
            create_small_table(
                input_df.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )
    return with_offsets.withColumn("row_no", col("row_no") + col("_shift")).drop(
        "_range", "_shift"
    )
