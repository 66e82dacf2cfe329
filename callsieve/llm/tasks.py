"""Helpers for running this package's array code in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from callsieve.llm.columns import sanitize_text
from callsieve.sources.files import join_path, qualify_path, write_bytes
from callsieve.workspace import new_scratch_path

# Intermediate arrays are about 20x the size of the input text. This limit keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_executors(spark: SparkSession) -> None:
    """Distribute this package to the executors and limit the Arrow batch size.

    With Spark's 64 MB default, the JVM and the Python worker hold several copies of each large batch
    off-heap. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    _distribute_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = qualify_path(
        spark,
        join_path(new_scratch_path(spark, "code"), f"{package_dir.name}-sources.zip"),
    )
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_slices(row_sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Group consecutive rows into (offset, length) slices of about ``SLICE_BYTES``, never splitting a row."""
    slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return ((start, end - start) for start, end in pairwise([*starts, len(row_sizes)]))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | Sequence],
    result_type: str,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF.

    ``func`` receives a slice of non-null texts and must return one value per text.
    """
    configure_executors(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts.slice(*row_slice)), arrow_type)
            for row_slice in iter_slices(byte_lengths(texts))
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(sanitize_text())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It returns any number of rows as a dict of columns.

    Results are streamed one slice at a time, which suits outputs as large as their input. ``size`` is
    the row size in bytes and defaults to the byte length of ``text``.
    """
    configure_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["_bytes"].to_numpy()):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(*row_slice)), output_schema
                )
            pa.default_memory_pool().release_unused()

    return df.withColumn(
        "_bytes", octet_length("text") if size is None else size
    ).mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Like ``map_slices``, but apply ``func`` to each group. The caller must ensure group sizes are bounded."""
    configure_executors(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), output_schema), schema
    )


def repartition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign zero-based ``shard`` ids to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = min(
        max(num_shards, 1),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.withColumn("shard", col("shard").cast("int")).repartitionById(
        num_partitions, "shard"
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
