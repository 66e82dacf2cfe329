"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped. The pieces are
hash-partitioned into shards of a few million tokens, which mixes the sources and makes the result
independent of the cluster. Each shard is packed by one task, with well under one percent padding.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from callsieve.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_ragged,
)
from callsieve.llm.columns import sanitize_text
from callsieve.llm.tasks import (
    arrow_schema,
    byte_lengths,
    repartition_by_shard,
    to_list_array,
    map_groups,
    iter_slices,
)
from callsieve.llm.vocabulary import END_OF_TEXT, broadcast_vocabulary
from callsieve.sources.files import Location
from callsieve.sources.tables import read_parquet

_PIECES_SCHEMA = "doc_id long, identity long, repeat long, offset long, ids binary"
SEQUENCES_SCHEMA = (
    "shard int, row int, length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


def pack_documents(
    documents: DataFrame,
    vocabulary_path: Location,
    *,
    length: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of ``length`` tokens.

    The rows of a ``shard``, ordered by ``row``, form its input matrices. ``input_ids`` and
    ``position_ids`` are packed little-endian unsigned integers; decode them with ``to_matrices``.
    Positions reset at each segment, and ``cu_seqlens`` holds the cumulative segment lengths from 0
    to ``n_tokens``. Segment ``i`` comes from document ``doc_ids[i]``, starting at token offset
    ``doc_offsets[i]``. Every document ends with the end-of-text token, which is also used for
    padding, with position id 0.

    Null or empty text yields only the end-of-text token. Null ids and duplicate rows are preserved.
    Pieces of equal length are placed in row hash order. Empty input returns no sequences.
    ``shard_bytes`` is the target average number of text bytes per shard.
    """
    if length < 1:
        raise ValueError("A sequence must have room for a token")
    vocabulary_broadcast = broadcast_vocabulary(documents.sparkSession, vocabulary_path)
    encoder = vocabulary_broadcast.value.encoder()
    if encoder.end_of_text is None:
        raise ValueError(f"{vocabulary_path} has no {END_OF_TEXT} token")
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Add a fixed overhead per row so that many empty texts cannot produce an oversized shard.
    num_shards = (
        texts.agg(F.sum(octet_length("text") + 32)).first()[0] or 0
    ) // shard_bytes + 1
    shard_id = pmod(xxhash64("identity", "repeat", "offset"), lit(num_shards))
    split_fn = partial(
        _split_documents, vocabulary_broadcast, length, arrow_schema(_PIECES_SCHEMA)
    )
    pieces = texts.withColumn("identity", xxhash64("doc_id", "text")).mapInArrow(
        split_fn, _PIECES_SCHEMA
    )
    pack_fn = partial(_pack_shard, length, encoder.dtype, encoder.end_of_text)
    return map_groups(
        repartition_by_shard(pieces.withColumn("shard", shard_id), num_shards),
        ["shard"],
        pack_fn,
        SEQUENCES_SCHEMA,
    )


def write_packed(
    documents: DataFrame,
    vocabulary_path: Location,
    output_path: Location,
    **options: int,
) -> DataFrame:
    """Write the result of ``pack_documents`` as Parquet to the new directory ``output_path`` and read it back."""
    pack_documents(documents, vocabulary_path, **options).write.option(
        "compression", "zstd"
    ).parquet(str(output_path))
    return read_parquet(documents.sparkSession, output_path, SEQUENCES_SCHEMA)


def to_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more packed rows into input id and position id matrices for a training loop."""
    shape = (len(sequences), sequences["length"][0].as_py())
    input_ids, position_ids = (
        Ragged.of_bytes(sequences[name]).values
        for name in ("input_ids", "position_ids")
    )
    return tuple(
        data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)
        for data in (input_ids, position_ids)
    )


def _split_documents(
    file: Broadcast, length: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces of at most ``length`` tokens.

    Duplicate rows get an occurrence number, which salts the hash to spread them across shards.
    """
    encoder = file.value.encoder()
    seen_counts = Counter()
    for batch in batches:
        for rows in (
            batch.slice(*part) for part in iter_slices(byte_lengths(batch["text"]))
        ):
            occurrences = []
            for row_hash in rows["identity"].to_pylist():
                occurrences.append(seen_counts[row_hash])
                seen_counts[row_hash] += 1
            tokens = encoder.encode_all(Ragged.of_bytes(rows["text"]))
            ids_with_eot = np.insert(
                tokens.values, tokens.bounds[1:], encoder.end_of_text
            )
            doc_lengths = tokens.lengths + 1
            piece_counts = -(-doc_lengths // length)
            doc_idx, offsets = np.repeat(
                np.arange(len(rows)), piece_counts
            ), length * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            columns = {
                name: rows[name].take(doc_idx) for name in ("doc_id", "identity")
            } | {
                "repeat": np.array(occurrences)[doc_idx],
                "offset": offsets,
                "ids": Ragged(
                    ids_with_eot,
                    lengths_to_offsets(
                        np.minimum(doc_lengths[doc_idx] - offsets, length)
                    ),
                ).to_binary(),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity, for best-fit lookups in O(log length)."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most_space = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its id and remaining capacity, or None if none fits."""
        if self._most_space[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_space[2 * node] < size)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_space[node] != value:
            self._most_space[node] = value
            value = max(value, self._most_space[node ^ 1])
            node //= 2


def assign_best_fit(sizes: list[int], length: int) -> list[int]:
    """Return the sequence id of each piece, assigned in input order by best-fit bin packing."""
    open_sequences = CapacityTree(length)
    num_sequences = 0
    assignments = []
    for size in sizes:
        sequence_id, capacity = open_sequences.take_tightest(size) or (
            num_sequences,
            length,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments.append(sequence_id)
        if capacity > size:
            open_sequences.add(sequence_id, capacity - size)
    return assignments


def _pack_shard(length: int, dtype: np.dtype, padding: int, pieces: pa.Table) -> dict:
    sizes = byte_lengths(pieces["ids"]) // dtype.itemsize
    by_size_desc = np.lexsort(
        [pieces["offset"].to_numpy(), pieces["identity"].to_numpy(), -sizes]
    )
    assignments = np.array(assign_best_fit(sizes[by_size_desc].tolist(), length))
    order = by_size_desc[np.argsort(assignments, kind="stable")]
    pieces = pieces.take(order)
    segments = Ragged(sizes[order], lengths_to_offsets(np.bincount(assignments)))
    n_tokens = segments.reduce()
    token_mask = np.arange(length) < n_tokens[:, None]

    input_ids = np.full(token_mask.shape, padding, dtype)
    input_ids[token_mask] = Ragged.of_bytes(pieces["ids"]).values.view(dtype)
    position_ids = np.zeros(token_mask.shape, "<u2" if length <= 1 << 16 else "<u4")
    position_ids[token_mask] = concat_ranges(
        np.zeros_like(segments.values), segments.values
    )
    segment_ends = (
        np.cumsum(segments.values) - lengths_to_offsets(n_tokens)[segments.owners]
    )
    cu_seqlens = Ragged(
        np.insert(segment_ends, segments.bounds[:-1], 0),
        lengths_to_offsets(segments.lengths + 1),
    )
    return {
        "shard": pieces["shard"][: len(segments)],
        "row": np.arange(len(segments)),
        "length": np.full(len(segments), length),
        "n_tokens": n_tokens,
        "input_ids": matrix_to_ragged(input_ids).to_binary(),
        "position_ids": matrix_to_ragged(position_ids).to_binary(),
        "cu_seqlens": cu_seqlens.to_lists(),
        "doc_ids": to_list_array(pieces["doc_id"].combine_chunks(), segments.bounds),
        "doc_offsets": to_list_array(
            pieces["offset"].combine_chunks(), segments.bounds
        ),
    }
