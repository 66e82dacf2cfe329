"""Tests that sequence packing preserves every document and matches a reference best-fit algorithm."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsieve.llm import queries
from callsieve.llm.packing import (
    assign_best_fit,
    to_matrices,
    pack_documents,
    write_packed,
)
from callsieve.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_empty_documents_df,
    random_text,
)
from tests.support import assert_same_rows, data_folder, collect_rows

EOS_TOKEN_ID = 50_256


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda length: st.tuples(st.just(length), st.lists(st.integers(1, length)))
    )
)
def test_best_fit_minimizes_remaining_capacity(case):
    length, sizes = case
    remaining = []
    for size, sequence_index in zip(sizes, assign_best_fit(sizes, length), strict=True):
        candidates = [capacity for capacity in remaining if capacity >= size]
        remaining += [] if candidates else [length]
        assert remaining[sequence_index] == min(candidates, default=length)
        remaining[sequence_index] -= size


def test_write_packed_preserves_all_tokens(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 60)) for _ in range(200)),
        " a" * 63,
        " a" * 64,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "a repeated row")] * 40]
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    write_packed(
        make_documents_df(spark, rows),
        vocabulary_path,
        tmp_path / "packed",
        length=64,
        shard_bytes=20_000,
    )

    table = pq.read_table(tmp_path / "packed")
    chunks, duplicate_row_shards = [], set()
    for row, ids, positions in zip(table.to_pylist(), *to_matrices(table), strict=True):
        assert (
            row["cu_seqlens"][0] == 0
            and row["cu_seqlens"][-1] == row["n_tokens"] <= len(ids) == 64
        )
        assert (ids[row["n_tokens"] :] == EOS_TOKEN_ID).all() and not positions[
            row["n_tokens"] :
        ].any()
        for doc_id, offset, span in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[slice(*span)].tolist() == list(range(span[1] - span[0]))
            chunks.append((doc_id, offset, ids[slice(*span)].tolist()))
        duplicate_row_shards |= {row["shard"]} if -1 in row["doc_ids"] else set()
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    encoded = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(chunks, expected)
    assert len(duplicate_row_shards) > 1


def test_packing_is_independent_of_partitioning_and_row_order(spark):
    rng = random.Random(2)
    rows = list(enumerate(random_text(rng, rng.randint(1, 20)) for _ in range(300)))
    packed = (
        collect_rows(
            pack_documents(
                df,
                resolve_vocabulary_path("byte_bpe_50k.tiktoken"),
                length=50,
                shard_bytes=9_000,
            )
        )
        for df in (
            make_documents_df(spark, rows, 1),
            make_documents_df(spark, rows[::-1], 3),
        )
    )
    assert_same_rows(*packed)


def test_packed_sequences_round_trip_with_minimal_padding(spark):
    data_dir = data_folder("sf0.01")
    table = queries.packed_sequences(spark, str(data_dir)).toArrow()
    assert table["n_tokens"].to_numpy().mean() > 0.99 * 2048
    chunks_by_doc = defaultdict(list)
    for row, ids in zip(table.to_pylist(), to_matrices(table)[0], strict=True):
        for doc_id, offset, span in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        ):
            chunks_by_doc[doc_id].append((offset, ids[slice(*span)].tolist()))
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    tokens = {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    texts = [
        (doc_id, reference_tokenizer.decode(ids[:-1])) for doc_id, ids in tokens.items()
    ]
    assert_same_rows(
        texts,
        collect_rows(
            spark.read.parquet(str(data_dir / "documents.parquet")).select(
                "doc_id", "text"
            )
        ),
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    assert (
        write_packed(
            make_empty_documents_df(spark), vocabulary_path, tmp_path / "packed"
        ).count()
        == 0
    )
