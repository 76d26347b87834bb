"""Runtime helpers for operators: Arrow UDFs over size-limited text slices and materialised intermediate tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from txrisk.session import session_settings
from txrisk.shipping import ship_package
from txrisk.sources.storage import materialised, scratch_folder

# Target size of a text slice. Bounds task memory and keeps the arrays in the CPU cache.
SLICE_BYTES = 2**21

# Applied while an operator runs its steps: limit Arrow batch size on both sides and clean up unused shuffle files.
STEP_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * SLICE_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_worker_caches = []


def multi_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator that materialises its steps to shared storage so they survive executor loss.

    Each step's shuffle files are deleted once it is written. Intermediate tables are deleted once the final
    result is written.
    """

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with session_settings(rows.sparkSession, STEP_SPARK_CONF):
            return materialised(build)(rows, *args, **kwargs)

    return wrapper


@multi_step
def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a separate step."""
    return rows


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Write DataFrames sequentially, so only one has shuffle files at a time, and return their union."""
    scratch_dir = scratch_folder(spark)
    with session_settings(spark, STEP_SPARK_CONF):
        for df in dfs:
            df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(schema).parquet(scratch_dir)


def worker_cache(build: Callable) -> Callable:
    """Cache a function's last result across tasks in a Python worker, until a different ``text_udf`` runs there."""
    _worker_caches.append(lru_cache(maxsize=1)(build))
    return _worker_caches[-1]


@lru_cache(maxsize=1)
def _reset_worker_caches(udf_id: uuid.UUID) -> None:
    for cache in _worker_caches:
        cache.cache_clear()


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return contiguous row slices of about ``SLICE_BYTES`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def text_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func(texts, *others)`` on slices of its input columns, passed as Arrow arrays.

    ``func`` must return a sequence with one value per row or, for a struct, a dict of field names to sequences.
    """
    ship_package(spark)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)
    udf_id = uuid.uuid4()

    def process_batch(*columns: pa.Array) -> pa.Array:
        _reset_worker_caches(udf_id)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays(
            [_to_arrow_array(result, arrow_type) for result in results]
        )

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF in every filter on its result.
    return arrow_udf(process_batch, data_type).asNondeterministic()


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[f.name], f.type) for f in fields], fields=fields
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
