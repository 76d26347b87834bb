"""Cached batch tokenization on the executors, matching the tokenizer's output exactly but several times faster.

Text is split into segments of one or a few pre-tokens, at boundaries that no token crosses. Most segments in a
corpus are duplicates, so a task encodes each distinct segment once and caches its token ids.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txrisk.llm.runtime import worker_cache
from txrisk.llm.words import byte_class, hash_ranges, sizes_to_offsets, concat_ranges

# A Python worker clears its segment cache above this many token ids (about 100 MB including the index).
_MAX_CACHED_IDS = 12_000_000

_ENCODE_BATCH_SIZE = 10_000

_SPACE = byte_class(string.whitespace)
_WORD_END = byte_class(string.ascii_letters + string.digits)
_PUNCTUATION = byte_class(".,;:!?")

# Synthetic text used to check that a tokenizer encodes segments independently.
_PROBE_TEXT = "  It's 12,5 km.\n\n\tNaïve  WORDS \n\nend, (really)! x "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file after checking that its tokens do not cross segment boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    ids_by_segment = [
        tokenizer.encode(segment, add_special_tokens=False).ids
        for segment in segment_texts(pa.array([probe]))[0].to_pylist()
    ]
    if expected_ids != list(chain.from_iterable(ids_by_segment)):
        raise ValueError(
            f"The tokens of {path} depend on text beyond white space or punctuation"
        )
    return spark.sparkContext.broadcast(tokenizer.to_str())


@lru_cache(maxsize=1)
def _multibyte_whitespace() -> list[bytes]:
    return [chr(code).encode() for code in range(128, 0x3001) if chr(code).isspace()]


def segment_texts(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into a flat array of segments and per-text offsets. A null text has no segments.

    A segment starts where whitespace follows non-whitespace, or where one of ``.,;:!?`` follows an ASCII letter
    or digit. Whether a position is a boundary depends only on the two adjacent characters.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(encoded)
    text_offsets = sizes_to_offsets(list(map(len, encoded)))
    is_space, is_word_end, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_SPACE, _WORD_END, _PUNCTUATION)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_word_end[:-1]
    )

    raw_bytes = np.frombuffer(data, np.uint8)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (raw_bytes >= 128)) + 1
    for space_bytes in _multibyte_whitespace():
        positions = after_multibyte[after_multibyte >= len(space_bytes)]
        for lookback, byte in enumerate(reversed(space_bytes), start=1):
            positions = positions[raw_bytes[positions - lookback] == byte]
        is_boundary[positions] = False

    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


@dataclass(frozen=True)
class EncodedSegments:
    """The segments of a batch of texts and their token ids.

    Segment ``i`` has ``sizes[i]`` ids at offset ``starts[i]`` in ``store``. Text ``j`` starts at segment ``firsts[j]``.
    """

    segments: pa.LargeStringArray
    firsts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    store: np.ndarray

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return (
            self.store[concat_ranges(self.starts, self.sizes)],
            sizes_to_offsets(self.sizes)[self.firsts],
        )


class SegmentEncoder:
    """A tokenizer with a bounded cache of encoded segments, keyed by 64-bit hash."""

    def __init__(self, tokenizer: Tokenizer, remembered_ids: int = _MAX_CACHED_IDS):
        self._tokenizer = tokenizer
        self._remembered_ids = remembered_ids
        self._forget()

    def _forget(self) -> None:
        # Use the maximum hash as a sentinel so that searchsorted always returns a valid index.
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._starts, self._sizes, self._store = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            np.empty(0, "<u4"),
        )

    def encode(self, texts: pa.Array) -> EncodedSegments:
        """Encode texts without adding special tokens."""
        if len(self._store) + len(self._hashes) > self._remembered_ids:
            self._forget()
        segments, text_offsets = segment_texts(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = (
            self._entries(dict_encoded.dictionary)
            if len(segments)
            else np.empty(0, np.int64)
        )
        codes = dict_encoded.indices.to_numpy()
        return EncodedSegments(
            segments,
            text_offsets,
            self._starts[cache_indices][codes],
            self._sizes[cache_indices][codes],
            self._store,
        )

    def _entries(self, distinct_segments: pa.LargeStringArray) -> np.ndarray:
        """Encode and cache any new segments, then return each segment's cache index."""
        _, offsets_buffer, data = distinct_segments.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(distinct_segments) + 1)
        hashes = hash_ranges(data.to_pybytes(), offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_new = self._hashes[positions] != hashes[order]

        ids, sizes = self._tokenise(
            distinct_segments.take(order[is_new])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[order[is_new]])
        self._starts = np.insert(
            self._starts,
            positions[is_new],
            len(self._store) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions[is_new], sizes)
        self._store = np.concatenate([self._store, ids])

        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + np.cumsum(is_new) - is_new
        return cache_indices

    def _tokenise(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for start in range(0, len(segments), _ENCODE_BATCH_SIZE):
            batch = segments[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return np.array(ids, "<u4"), np.diff(offsets)


@worker_cache
def task_encoder(shared: Broadcast) -> SegmentEncoder:
    """Return the encoder for a broadcast tokenizer, cached per Python worker across the tasks of a job."""
    # Disable tokenizer parallelism by default, since Spark allocates one core to the task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SegmentEncoder(Tokenizer.from_str(shared.value))
