"""BPE encoding and decoding, with chunk-level deduplication so that shared text is encoded once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks regardless of its position. Duplicate chunks are encoded once, and their token ids are joined
back to the documents that contain them. The remaining text is encoded per document. A chunk boundary
may fall inside a word, so the text around it is re-encoded until the tokens match on both sides.
"""

from bisect import bisect_left
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    octet_length,
    size,
    struct,
    xxhash64,
)

from callsieve.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from callsieve.llm.columns import content_hash, sanitize_text
from callsieve.llm.tasks import (
    to_list_array,
    map_slices,
    apply_text_udf,
    to_struct_array,
)
from callsieve.llm.vocabulary import Encoder, broadcast_vocabulary
from callsieve.operators.joins import salted_join
from callsieve.sources.files import Location
from callsieve.workspace import Scratch, materialize

# The rolling hash is a 32-bit gear hash, so each byte is shifted out after 32 steps.
_HASH_WINDOW = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)


def encode_documents(
    documents_df: DataFrame,
    vocab_path: Location,
    *,
    chunk_bytes: int = 512,
    packed_ids: bool = False,
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``n_tokens``, ``ids``, the ``decoded`` text and ``reused_bytes``.

    The token ids exactly match the tokenizer library's output for the full text, without added
    special tokens. They are an array, or little-endian uint32 bytes if ``packed_ids`` is set.
    ``chunk_bytes`` is the average chunk size and does not affect the token ids.

    Null text is treated as empty and has no tokens. Null document ids and duplicate rows are
    preserved, texts are never truncated, and empty input produces empty output.
    """
    spark = documents_df.sparkSession
    vocab_broadcast = broadcast_vocabulary(spark, vocab_path)
    texts = documents_df.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        content_hash().alias("content"),
    )
    # Compress texts before the shuffle, to two thirds of their size with the shuffle codec alone.
    compressed = apply_text_udf(spark, _compress, "binary").alias("compressed")
    compressed_df = texts.select(
        "doc_id", "content", octet_length("text").alias("size"), compressed
    )
    with Scratch(spark) as scratch:
        occurrences_df = _find_duplicate_chunks(texts, chunk_bytes, scratch)
        encoded_df = scratch.store(
            _encode_duplicate_chunks(occurrences_df, compressed_df, vocab_broadcast)
        )
        reusable_df = materialize(
            salted_join(
                occurrences_df,
                encoded_df.drop("count"),
                ["digest"],
                spread_by="content",
                counts=encoded_df,
            )
            .groupBy("content")
            .agg(
                F.max("copies").alias("count"),
                collect_list(struct("start", "end", "ids")).alias("chunks"),
            )
        )
    # Force a shuffle between compression and assembly; otherwise every task would hold two Python workers.
    chunks_df = reusable_df.drop("count").hint("merge")
    joined_df = salted_join(
        compressed_df,
        chunks_df,
        ["content"],
        "left",
        spread_by="doc_id",
        counts=reusable_df,
    )
    ids_type = "binary" if packed_ids else "array<int>"
    schema = (
        f"doc_id long, n_tokens long, ids {ids_type}, decoded string, reused_bytes long"
    )
    return map_slices(
        joined_df,
        partial(_assemble_documents, vocab_broadcast, packed_ids),
        schema,
        col("size"),
    )


def decode_documents(encoded_df: DataFrame, vocab_path: Location) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded``. Null arrays count as empty, and null ids are skipped."""
    vocab_broadcast = broadcast_vocabulary(encoded_df.sparkSession, vocab_path)

    def decode(rows: pa.RecordBatch) -> dict:
        offsets = rows["ids"].offsets.to_numpy()
        ids = Ragged(rows["ids"].flatten().to_numpy(), offsets - offsets[0])
        return {
            "doc_id": rows["doc_id"],
            "decoded": vocab_broadcast.value.encoder().decode_all(ids),
        }

    ids = array_compact(coalesce("ids", array()).cast("array<int>")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_slices(ids_df, decode, "doc_id long, decoded string", 4 * size("ids"))


def _compress(texts: pa.Array) -> list[bytes]:
    return list(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            texts.cast(pa.binary()).to_pylist(),
        )
    )


def _decompress(compressed: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()))


def content_defined_chunks(texts: pa.Array, chunk_bytes: int) -> pa.Array:
    """Split each text into chunks with a 128-bit ``digest`` and byte offsets. Empty text yields one empty chunk.

    A cut point is placed before any character where the rolling hash is at or below a threshold,
    unless it is too close to the start of the text or to the previous candidate.
    """
    raw = Ragged.of_bytes(texts)
    rolling_hashes = _GEAR_TABLE.take(raw.values)
    window = 1
    while window < _HASH_WINDOW:
        rolling_hashes[window:] += rolling_hashes[:-window] << window
        window *= 2
    cuts = np.flatnonzero(rolling_hashes <= 0xFFFFFFFF // chunk_bytes)
    cuts = cuts[(raw.values[cuts] & 0xC0) != 0x80]
    cuts = cuts[
        cuts - raw.bounds[np.searchsorted(raw.bounds, cuts, "right") - 1]
        >= _HASH_WINDOW
    ]
    cuts = cuts[
        np.diff(cuts, prepend=-chunk_bytes) > min(chunk_bytes // 16, _HASH_WINDOW)
    ]
    offsets = np.sort(np.concatenate([cuts, raw.bounds]))
    chunks = Ragged(
        offsets[:-1], np.searchsorted(cuts, raw.bounds) + np.arange(len(raw) + 1)
    )
    view = memoryview(raw.values)
    text_starts = raw.bounds[chunks.owners]
    digests = pa.array(
        [xxhash.xxh3_128_digest(view[a:b]) for a, b in pairwise(offsets.tolist())],
        pa.binary(),
    )
    return to_list_array(
        to_struct_array(
            digest=digests,
            start=offsets[:-1] - text_starts,
            end=offsets[1:] - text_starts,
        ),
        chunks.bounds,
    )


def _find_duplicate_chunks(
    texts: DataFrame, chunk_bytes: int, scratch: Scratch
) -> DataFrame:
    """Locate, within the distinct texts, every chunk that is duplicated in the corpus. Only hashes are shuffled."""
    chunk_type = "array<struct<digest: binary, start: int, end: int>>"
    chunks = apply_text_udf(
        texts.sparkSession,
        partial(content_defined_chunks, chunk_bytes=chunk_bytes),
        chunk_type,
    )
    chunked_df = scratch.store(
        texts.select("content", chunks.alias("chunks"))
        .groupBy("content")
        .agg(count("*").alias("copies"), first("chunks").alias("chunks"))
    )
    occurrences_df = chunked_df.select("content", "copies", inline("chunks"))
    occurrence_id = xxhash64("content", "start")
    duplicates_df = scratch.store(
        occurrences_df.groupBy("digest")
        .agg(
            F.sum("copies").alias("uses"),
            count("*").alias("count"),
            F.min(occurrence_id).alias("source"),
        )
        .where(col("uses") > 1)
    )
    matched_df = salted_join(
        occurrences_df,
        duplicates_df,
        ["digest"],
        spread_by=occurrence_id,
        counts=duplicates_df,
    )
    return scratch.store(
        matched_df.withColumn("is_source", occurrence_id == col("source")).drop(
            "source", "uses"
        )
    )


def _encode_duplicate_chunks(
    occurrences_df: DataFrame, compressed_df: DataFrame, file: Broadcast
) -> DataFrame:
    """Encode each duplicate chunk into packed ``ids``, using one of its ``count`` occurrences."""

    def encode(rows: pa.RecordBatch) -> dict:
        texts = zip(
            _decompress(rows["compressed"]), rows["wanted"].to_pylist(), strict=True
        )
        pieces = [
            text[span["start"] : span["end"]] for text, spans in texts for span in spans
        ]
        chunks = rows["wanted"].flatten()
        ids = _encode_pieces(file.value.encoder(), pieces)
        return {
            "digest": chunks.field("digest"),
            "count": chunks.field("count"),
            "ids": ids,
        }

    chunks_to_encode = collect_list(struct("digest", "count", "start", "end")).alias(
        "wanted"
    )
    source_chunks_df = (
        occurrences_df.where("is_source").groupBy("content").agg(chunks_to_encode)
    )
    source_texts_df = (
        compressed_df.drop("doc_id")
        .dropDuplicates(["content"])
        .join(source_chunks_df, "content")
    )
    return map_slices(
        source_texts_df, encode, "digest binary, count long, ids binary", col("size")
    )


def _encode_pieces(encoder: Encoder, pieces: list[bytes]) -> pa.Array:
    return encoder.encode_all(
        Ragged.of_bytes(pa.array(pieces, pa.large_binary()))
    ).to_binary()


def _assemble_documents(
    file: Broadcast, packed_ids: bool, rows: pa.RecordBatch
) -> dict:
    """Encode the gaps between each text's duplicate chunks, merge all token ids, and decode the result."""
    encoder = file.value.encoder()
    texts = _decompress(rows["compressed"])
    ids_by_span = [
        {(c["start"], c["end"]): c["ids"] for c in chunks or ()}
        for chunks in rows["chunks"].to_pylist()
    ]
    offsets = [
        sorted({0, len(text)}.union(*spans))
        for text, spans in zip(texts, ids_by_span, strict=True)
    ]
    reused_bytes = [sum(end - start for start, end in spans) for spans in ids_by_span]
    gaps = [
        (row, span)
        for row in range(len(texts))
        for span in pairwise(offsets[row])
        if span not in ids_by_span[row]
    ]
    gap_ids = _encode_pieces(
        encoder, [texts[row][start:end] for row, (start, end) in gaps]
    )
    for (row, span), ids in zip(gaps, gap_ids.to_pylist(), strict=True):
        ids_by_span[row][span] = ids
    merged_ids = [
        reencode_chunk_boundaries(
            encoder,
            text,
            text_offsets,
            [chunk_tokens[span] for span in pairwise(text_offsets)],
        )
        for text, text_offsets, chunk_tokens in zip(
            texts, offsets, ids_by_span, strict=True
        )
    ]
    packed = Ragged.of_bytes(pa.array(merged_ids, pa.large_binary()))
    ids = Ragged(
        packed.values.view(encoder.dtype).astype("<i4"),
        packed.bounds // encoder.dtype.itemsize,
    )
    return {
        "doc_id": rows["doc_id"],
        "n_tokens": ids.lengths,
        "ids": ids.to_binary() if packed_ids else ids.to_lists(),
        "decoded": encoder.decode_all(ids),
        "reused_bytes": reused_bytes,
    }


def reencode_chunk_boundaries(
    encoder: Encoder, text: bytes, offsets: list[int], chunk_tokens: list[bytes]
) -> bytes:
    """Merge independently encoded chunks, delimited by ``offsets``, into the packed token ids of ``text``.

    The word spanning each boundary is re-encoded. The window expands by one word on each side that
    does not match yet, meaning the chunk has no token boundary at the window's edge or has a different
    token there. Words are encoded independently, so a match on both sides guarantees an exact result.
    """
    token_size = encoder.dtype.itemsize
    ids = bytearray(chunk_tokens[0] if chunk_tokens else b"")
    next_chunk = 1
    while next_chunk < len(chunk_tokens):
        boundary = offsets[next_chunk]
        start = encoder.word_start(text, boundary)
        end = encoder.word_end(text, boundary)
        while True:
            last_chunk = bisect_left(offsets, end) - 1
            left_ids, window_ids, right_ids = map(
                encoder.encode,
                (
                    text[start:boundary],
                    text[start:end],
                    text[offsets[last_chunk] : end],
                ),
            )
            left_matches = start == 0 or (
                ids.endswith(left_ids)
                and window_ids[:token_size] == left_ids[:token_size]
            )
            right_matches = end == len(text) or (
                chunk_tokens[last_chunk].startswith(right_ids)
                and window_ids[-token_size:] == right_ids[-token_size:]
            )
            if left_matches and right_matches:
                break
            start = start if left_matches else encoder.word_start(text, start)
            end = end if right_matches else encoder.word_end(text, end)
        ids[len(ids) - len(left_ids) if start else 0 :] = (
            window_ids + chunk_tokens[last_chunk][len(right_ids) :]
        )
        next_chunk = last_chunk + 1
    return bytes(ids)
