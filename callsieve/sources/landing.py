"""Read CSV batch files with schema drift from a landing directory.

Spark's CSV reader applies one file's column order to every file in a read, and reading each file
separately grows the query plan with the file count. It also fails on very wide lines, skips lines of
control characters, and looks for the header only in a file's first block. The files are therefore
read together as text, and each line is parsed using the column positions from its own file's header.
"""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)

from callsieve.functions.csv_text import has_content, split_fields, split_record
from callsieve.functions.reuse import built_once
from callsieve.schema import RECORD_FIELDS
from callsieve.sources.files import (
    Location,
    join_path,
    copy_file,
    exists,
    is_folder,
    literal,
    resolve_hadoop_path,
    qualify_path,
)
from callsieve.sources.heads import BatchFile, can_read_heads, read_header_lines
from callsieve.sources.tables import (
    list_input_files,
    load_paths,
    create_local_dataframe,
)
from callsieve.workspace import materialize, new_scratch_path

# Keeps each scan's broadcast of column layouts (a file name and eleven integers per file) under 100 MB.
MAX_FILES_PER_SCAN = 250_000

# Hadoop's local checksum handling fails on file names with a colon, and input files have no checksums anyway.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class Delivery:
    """The result of reading batch files: ``rows`` in the raw schema, and ``headers`` (see ``read_headers``)."""

    rows: DataFrame
    headers: DataFrame


def _create_reader(spark: SparkSession, source: str) -> DataFrameReader:
    return spark.read.format(source).options(**_WITHOUT_CHECKSUMS)


def _decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs because Spark leaves them unencoded."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def filter_batch_files(files: DataFrame, folder: Location) -> DataFrame:
    """Keep rows whose ``path`` is a batch file in ``folder``, and add the file name as ``source_file``.

    A batch file is a direct child of ``folder``, ends in ``.csv`` and does not start with ``_`` or ``.``.
    """
    file_name = substring_index("path", "/", -1)
    is_direct_child = col("path") == concat(
        lit(join_path(qualify_path(files.sparkSession, folder), "")), file_name
    )
    return files.where(
        is_direct_child & file_name.rlike(r"(?s)^[^_.].*\.csv\z")
    ).withColumn("source_file", file_name)


def _list_csv_files(
    spark: SparkSession, folder: Location
) -> tuple[DataFrame, DataFrame]:
    """Return Spark's ``binaryFile`` listing, which omits empty files, and a complete listing of batch files."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"The input path {folder} does not exist")
    # Recursive lookup disables partition discovery, which would treat a subdirectory like state=held as a partition.
    files_df = _create_reader(spark, "binaryFile").load(
        literal(folder), recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    path = _decode_uri(regexp_replace("uri", r"^(\w+:)///", "$1/"))
    return files_df, filter_batch_files(
        list_input_files(files_df).select(path.alias("path")), folder
    )


def _no_batches_error(folder: Location) -> FileNotFoundError:
    return FileNotFoundError(f"The folder {folder} holds no CSV batch")


def list_batch_sizes(spark: SparkSession, folder: Location) -> DataFrame:
    """Return ``source_file`` and ``size_bytes`` for each batch in ``folder``. Sizes are looked up on the executors."""
    files_df, batches_df = _list_csv_files(spark, folder)
    if batches_df.isEmpty():
        raise _no_batches_error(folder)
    sizes_df = filter_batch_files(
        files_df.select("path", "length"), folder
    ).unionByName(batches_df.withColumn("length", lit(0)))
    return sizes_df.groupBy("source_file").agg(F.max("length").alias("size_bytes"))


def list_batches(spark: SparkSession, input_path: Location) -> list[BatchFile]:
    """List the batch files in a landing directory. A path to a single file is accepted regardless of its name."""
    if exists(spark, input_path) and not is_folder(spark, input_path):
        return [_ensure_readable_batch(spark, qualify_path(spark, input_path))]
    batches = sorted(
        map(BatchFile._make, _list_csv_files(spark, input_path)[1].collect())
    )
    if not batches:
        raise _no_batches_error(input_path)
    return batches


def _ensure_readable_batch(spark: SparkSession, path: str) -> BatchFile:
    """Return the batch, using a renamed scratch copy if Spark would skip it as hidden or wrongly decompress it."""
    file_name = path.rpartition("/")[2]
    if not (
        file_name.startswith(("_", "."))
        or file_name.endswith("._COPYING_")
        or _has_false_compression_suffix(spark, path)
    ):
        return BatchFile(path, file_name)
    scratch_path = qualify_path(
        spark, join_path(new_scratch_path(spark, "batch"), "batch.csv")
    )
    copy_file(spark, path, scratch_path)
    return BatchFile(scratch_path, file_name)


def _has_false_compression_suffix(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    if (codec := codec_factory.getCodec(hadoop_path)) is None:
        return False
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            # On non-bzip2 input, the bzip2 decoder finds no block and returns EOF instead of raising.
            return codec.createInputStream(stream).read() < 0 and path.endswith(".bz2")
    except Py4JJavaError:
        return True


def read_lines(spark: SparkSession, batches: Sequence[BatchFile]) -> DataFrame:
    """Read each ``line`` of the batches with its ``source_file``. Filtering on that column prunes whole files."""
    file_name = (
        lit(batches[0].name)
        if batches[0].is_copy
        else _decode_uri(col("_metadata.file_name"))
    )
    lines_df = load_paths(
        _create_reader(spark, "text"), [batch.path for batch in batches]
    )
    block_offset = col("_metadata.file_block_start")
    return lines_df.select(
        file_name.alias("source_file"),
        block_offset.alias("block"),
        col("value").alias("line"),
    )


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add ``sequence``, which increments by one per line within the file split starting at offset ``block``.

    Both values are stable only within a single evaluation of the DataFrame.
    """
    return lines_df.withColumn("sequence", monotonically_increasing_id())


def read_headers(spark: SparkSession, batches: Sequence[BatchFile]) -> DataFrame:
    """Return one row per batch with ``source_file``, ``header`` (the first non-blank line) and its ``columns``.

    An empty or all-blank file has a null header and no columns.
    """
    return _read_first_lines(spark, batches).withColumn("columns", _header_columns())


def _read_first_lines(spark: SparkSession, batches: Sequence[BatchFile]) -> DataFrame:
    if can_read_heads(batches):
        return read_header_lines(spark, batches)
    lines_df = with_line_position(read_lines(spark, batches)).where(
        has_content(col("line"))
    )
    candidates_df = lines_df.select(
        "source_file", struct("block", "sequence", "line").alias("candidate")
    )
    return _aggregate_per_batch(
        candidates_df, batches, F.min("candidate")["line"].alias("header")
    )


def _aggregate_per_batch(
    df: DataFrame, batches: Sequence[BatchFile], *aggregates: Column
) -> DataFrame:
    file_names_df = create_local_dataframe(
        df.sparkSession, ([batch.name] for batch in batches), "source_file string"
    ).coalesce(1)
    return (
        df.unionByName(file_names_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(*aggregates)
    )


@built_once
def _header_columns() -> Column:
    return coalesce(split_fields(col("header")), array().cast("array<string>"))


@built_once
def field_positions() -> Column:
    """Return an array of each record field's 1-based position in ``columns``, in ``RECORD_FIELDS`` order.

    A position is null if there is no exact match, or if the name is duplicated (ignoring case).
    """
    columns = col("columns")

    def find_position(field: Column) -> Column:
        is_unique = size(F.filter(columns, lambda name: lower(name) == field)) == 1
        return when(is_unique, nullif(array_position(columns, field), lit(0))).cast(
            "int"
        )

    return transform(lit(list(RECORD_FIELDS)), find_position)


def read_delivery(spark: SparkSession, input_path: Location) -> Delivery:
    """Read a landing directory or a single file."""
    return read_batches(spark, list_batches(spark, input_path))


def read_batches(
    spark: SparkSession, batches: Sequence[BatchFile], with_cells: bool = False
) -> Delivery:
    """Read batch files into the raw schema, mapping columns by each file's own header.

    Every non-blank line after the header produces a row. A field is null if the header lacks it,
    the line is too short or the value is empty; unexpected columns and extra values are dropped.
    ``with_cells`` adds a ``cells`` array containing all of the line's values in their original order.
    """
    scans = [
        _read_in_single_scan(spark, batches[start : start + MAX_FILES_PER_SCAN])
        for start in range(0, len(batches), MAX_FILES_PER_SCAN)
    ]
    raw_df = reduce(DataFrame.unionByName, (scan.rows for scan in scans))
    headers_df = reduce(DataFrame.unionByName, (scan.headers for scan in scans))
    return Delivery(raw_df if with_cells else raw_df.drop("cells"), headers_df)


def _read_in_single_scan(spark: SparkSession, batches: Sequence[BatchFile]) -> Delivery:
    """Read a group of batch files through one text source.

    A scan cannot distinguish the header from an identical later line, so all matching lines are
    filtered out and the repeats are then added back as data rows.
    """
    lines_df = read_lines(spark, batches)
    matches_header = xxhash64("line") == col("header_hash")
    header_hash = xxhash64("header").alias("header_hash")
    header_hashes_df = broadcast(
        _read_first_lines(spark, batches).select("source_file", header_hash)
    )
    header_matches_df = lines_df.join(header_hashes_df, "source_file", "left").where(
        matches_header
    )
    header_counts_df = _aggregate_per_batch(
        header_matches_df,
        batches,
        F.min("line").alias("header"),
        count("line").alias("copies"),
    )
    headers_df = materialize(
        header_counts_df.withColumn("columns", _header_columns()).withColumn(
            "positions", field_positions()
        )
    )

    layouts_df = broadcast(headers_df.select("source_file", header_hash, "positions"))
    data_lines_df = (
        lines_df.where(has_content(col("line")))
        .join(layouts_df, "source_file", "left")
        .where(~matches_header)
    )
    repeated_headers_df = headers_df.where(col("copies") > 1).withColumn(
        "copy", explode(sequence(lit(2), "copies"))
    )
    layout_cols = ("source_file", "positions")
    records_df = data_lines_df.select(*layout_cols, "line").union(
        repeated_headers_df.select(*layout_cols, "header")
    )
    raw_df = records_df.withColumn("cells", _split_line()).select(
        *fields_from_cells(), "source_file", "cells"
    )
    return Delivery(raw_df, headers_df.drop("copies", "positions"))


@built_once
def _split_line() -> Column:
    return split_record(col("line"))


@built_once
def fields_from_cells() -> tuple[Column, ...]:
    """Extract the ten record fields from ``cells`` using the file's ``positions``. Empty strings become null."""
    cells = (
        try_element_at("cells", col("positions")[index])
        for index in range(len(RECORD_FIELDS))
    )
    return tuple(
        nullif(cell, lit("")).alias(field)
        for cell, field in zip(cells, RECORD_FIELDS, strict=True)
    )
