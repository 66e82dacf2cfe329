"""Batch tokenization with public BPE vocabularies and a per-word cache.

A BPE tokenizer splits on whitespace before applying merges, so a text's token ids are the
concatenation of its words' ids. Since most words in a corpus repeat, tokenizing each distinct word
once per worker produces the same ids in a fraction of the time.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from callsieve.llm.arrays import Ragged, lengths_to_offsets
from callsieve.llm.tasks import configure_executors
from callsieve.sources.files import Location, join_path, read_bytes

# Pre-tokenization regex for byte-level vocabularies loaded from tiktoken rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Together, these limits keep each worker's word cache under 50 MB.
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 40

# Synthetic text used to check that a vocabulary supports word-by-word encoding.
_PROBE_TEXT = "It's one of the  texts,\n\nin New York, e.g. at a.com: 12 345 \t(naïve) ΟΔΟΣ \u00a0x\n    def f ( ) :\n"


def resolve_vocabulary_path(name: str, directory: Location | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return join_path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class VocabularyFile:
    """Contents of a Hugging Face tokenizers ``.json`` file or a ``.tiktoken`` rank file."""

    content: bytes
    holds_ranks: bool

    def encoder(self) -> "Encoder":
        return _get_cached_encoder(self)


@lru_cache(maxsize=1)
def _get_cached_encoder(file: VocabularyFile) -> "Encoder":
    return (_RankEncoder if file.holds_ranks else _JsonEncoder)(file.content)


def broadcast_vocabulary(spark: SparkSession, path: Location) -> Broadcast:
    """Load, validate and broadcast a ``VocabularyFile`` (a few MB) from a URI or a driver-local path."""
    content = read_bytes(spark, path) if "://" in str(path) else Path(path).read_bytes()
    file = VocabularyFile(content, str(path).endswith(".tiktoken"))
    encoder = file.encoder()
    probe = " ".join([_PROBE_TEXT, *encoder.special_tokens]).encode()
    if encoder.encode_all(
        Ragged.of_bytes(pa.array([probe]))
    ).values.tobytes() != encoder.encode(probe):
        raise ValueError(f"{path} merges tokens across words, which is not supported")
    configure_executors(spark)
    return spark.sparkContext.broadcast(file)


class Encoder:
    """Encodes UTF-8 text as little-endian uint16 token ids, or uint32 for larger vocabularies."""

    def __init__(self, size: int, end_of_text: int | None, special_tokens: list[str]):
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.end_of_text = end_of_text
        self.special_tokens = special_tokens
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        ] = False
        self._remembered: dict[bytes, bytes] = {}

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def decode_all(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text, including special tokens."""
        raise NotImplementedError

    def encode(self, text: bytes) -> bytes:
        """Encode a single text to packed token ids, bypassing the word cache."""
        return np.array(self._tokenize([text.decode()])[0], self.dtype).tobytes()

    def encode_all(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids, word by word.

        A word includes one leading space or newline. A comma or period after a-z starts a new word.
        """
        data = texts.values
        punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._begins_word[data[spaces + 1]]]] = True
        # Whitespace in a text's last byte cannot start a word, since the next byte belongs to another text.
        is_boundary[texts.bounds - 1] = False
        is_boundary[punctuation[(data[punctuation - 1] - ord("a")) < 26]] = True
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data, word_offsets).to_binary().dictionary_encode()
        packed = Ragged.of_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        token_offsets = (
            packed.bounds[np.searchsorted(word_offsets, texts.bounds)]
            // self.dtype.itemsize
        )
        return Ragged(packed.values.view(self.dtype), token_offsets)

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._remembered.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        ids = self._tokenize([words[idx].decode() for idx in cache_misses])
        encoded = Ragged(
            np.fromiter(chain.from_iterable(ids), self.dtype),
            lengths_to_offsets(list(map(len, ids))),
        )
        if len(self._remembered) + len(cache_misses) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._remembered = dict(
                islice(self._remembered.items(), MAX_CACHED_WORDS * 3 // 4)
            )
        for idx, word_ids in zip(
            cache_misses,
            encoded.to_binary().to_numpy(zero_copy_only=False),
            strict=True,
        ):
            packed[idx] = word_ids
            if len(words[idx]) <= MAX_CACHED_WORD_BYTES:
                self._remembered[words[idx]] = word_ids
        return pa.array(packed, pa.large_binary())

    def word_start(self, text: bytes, offset: int) -> int:
        """Return the start of the last word with at least one non-space byte before ``offset``, or 0 if none."""
        start = text.rfind(b" ", 0, max(offset - 1, 0))
        while start > 0 and not self._begins_word[text[start + 1]]:
            start = text.rfind(b" ", 0, start)
        return max(start, 0)

    def word_end(self, text: bytes, offset: int) -> int:
        """Return the start of the first word after ``offset``, or the text length if there is none."""
        end = text.find(b" ", offset + 1, len(text) - 1)
        while end >= 0 and not self._begins_word[text[end + 1]]:
            end = text.find(b" ", end + 1, len(text) - 1)
        return end if end >= 0 else len(text)


class _JsonEncoder(Encoder):
    """Encoder backed by ``tokenizers``. As in that library, special token strings map to their special ids."""

    def __init__(self, content: bytes):
        # Each Spark task gets one core, so disable the library's thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        super().__init__(
            self._tokenizer.get_vocab_size(),
            self._tokenizer.token_to_id(END_OF_TEXT),
            added_tokens,
        )

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def decode_all(self, ids: Ragged) -> pa.Array:
        id_lists = ids.to_lists()
        if self._tokenizer.decoder is None:
            # If the file defines no decoder, join the raw tokens with spaces.
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    id_lists.offsets, self._tokens.take(id_lists.values)
                ),
                " ",
            )
        return pa.array(
            self._tokenizer.decode_batch(
                id_lists.to_pylist(), skip_special_tokens=False
            ),
            pa.string(),
        )


class _RankEncoder(Encoder):
    """Encoder backed by ``tiktoken``. All input is treated as ordinary text; the end-of-text id is max rank + 1."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        eot_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: eot_id},
        )
        super().__init__(eot_id + 1, eot_id, [])

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))

    def decode_all(self, ids: Ragged) -> pa.Array:
        return pa.array(
            [self._encoding.decode(ids[row].tolist()) for row in range(len(ids))],
            pa.string(),
        )
