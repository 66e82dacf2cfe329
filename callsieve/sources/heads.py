"""Read the header lines of many files on the executors without scanning the full files.

Spark's built-in readers cannot stop early, so reading headers with them requires a full scan. Arrow
can, but it supports fewer file systems than Hadoop and does not share Hadoop's credentials.
"""

import io
import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from callsieve.sources.tables import create_local_dataframe

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}

# Opening fewer files than this does not justify the overhead of starting a Python worker.
_MIN_FILES_PER_TASK = 128


class BatchFile(NamedTuple):
    """The full path that a batch is read from, and its original file name."""

    path: str
    name: str

    @property
    def is_copy(self) -> bool:
        return not self.path.endswith(f"/{self.name}")


def to_arrow_location(path: str) -> tuple[str, str]:
    """Convert a fully qualified Hadoop path to an Arrow file system URI and path."""
    scheme, _, rest = path.partition(":")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    authority, _, relative_path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    is_object_store = scheme in ("s3", "gs")
    return f"{scheme}://{authority}/", (
        f"{authority}/{relative_path}" if is_object_store else f"/{relative_path}"
    )


def can_read_heads(files: Sequence[BatchFile]) -> bool:
    """Return whether all paths end in ``.csv`` (assumed uncompressed) and Arrow can find the first file."""
    if not all(file.path.endswith(".csv") for file in files):
        return False
    uri, path = to_arrow_location(files[0].path)
    try:
        return pyarrow.fs.FileSystem.from_uri(uri)[0].get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def read_header_lines(spark: SparkSession, files: Sequence[BatchFile]) -> DataFrame:
    """Return one row per file with ``source_file`` and ``header``, its first non-blank line or null."""

    # Nested so that it is pickled by value; executors do not need this package installed.
    def extract_headers(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_systems = {}
        for record_batch in record_batches:
            headers = []
            for uri, path in zip(
                record_batch["uri"].to_pylist(),
                record_batch["path"].to_pylist(),
                strict=True,
            ):
                if uri not in file_systems:
                    file_systems[uri] = pyarrow.fs.FileSystem.from_uri(uri)[0]
                stream = file_systems[uri].open_input_stream(path, compression=None)
                with io.TextIOWrapper(
                    stream, encoding="utf-8-sig", errors="replace"
                ) as lines:
                    non_blank_lines = (
                        line.removesuffix("\n")
                        for line in lines
                        if line.strip(string.whitespace)
                    )
                    headers.append(next(non_blank_lines, None))
            yield pa.record_batch(
                {
                    "source_file": record_batch["source_file"],
                    "header": pa.array(headers, pa.string()),
                }
            )

    file_rows = [(file.name, *to_arrow_location(file.path)) for file in files]
    return (
        create_local_dataframe(
            spark, file_rows, "source_file string, uri string, path string"
        )
        .coalesce(math.ceil(len(files) / _MIN_FILES_PER_TASK))
        .mapInArrow(extract_headers, "source_file string, header string")
    )
