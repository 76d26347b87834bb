"""Vectorised word splitting and hashing for batches of texts on the executors."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)

# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64


def byte_class(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``bytes.translate`` table mapping these ASCII characters, and optionally all non-ASCII bytes, to 1."""
    return bytes(
        chr(code) in characters if code < 128 else beyond_ascii for code in range(256)
    )


def negated_byte_class(characters: str) -> bytes:
    """Build a byte class that matches everything except these ASCII characters."""
    return bytes(1 - is_member for is_member in byte_class(characters))


NON_SPACE = negated_byte_class(string.whitespace)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ``[start, start + size)`` ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint64 hashes. For speed, sorts them with the index packed into the low bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    ordered = hashes[order]
    return (
        order[np.argsort(ordered, kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = splitmix64_mix(
        (uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        hashes[pending] = splitmix64_mix(
            hashes[pending]
            ^ (
                uint64_windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by doubling. The result is empty if the input is too short."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64_mix(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


def merged_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as UTF-8 byte ranges. A null text has no words.

    Text ``i`` starts at byte ``bounds[i]`` of ``data`` and at word ``firsts[i]``. Each text is newline-terminated.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into maximal runs of the ``word_bytes`` class, which must exclude the newline byte."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([*encoded, b""])
        bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        starts, ends = find_true_runs(
            np.frombuffer(data.translate(word_bytes), bool)
        ).T.copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word after lowercasing ASCII letters."""
        return hash_ranges(self.data.lower(), self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets. A text with 1 to ``width`` words yields one shingle."""
        counts = self.counts
        padded = np.insert(self.hashes(), np.repeat(self.firsts[1:], width - 1), 0)
        starts = self.firsts[:-1] + np.arange(len(counts)) * (width - 1)
        sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return ngram_hashes(padded, width)[
            concat_ranges(starts, sizes)
        ], sizes_to_offsets(sizes)

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words in their original form."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.firsts))

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class."""
        mask = np.frombuffer(self.data.translate(class_table), np.uint8)
        return (
            np.add.reduceat(mask, self.bounds[:-1], dtype=np.uint32).astype(np.int64)
            - class_table[ord("\n")]
        )

    def without(self, text_index: int, spans: Sequence[tuple[int, int]]) -> str:
        """Remove merged word spans and their trailing separators from a text, keeping a separator's line break."""
        first_word, end_word = self.firsts[text_index : text_index + 2]
        position = self.bounds[text_index]
        text_end = self.bounds[text_index + 1] - 1
        pieces = []
        for start, end in spans:
            prefix = self.data[position : self.starts[first_word + start]]
            position = (
                self.starts[first_word + end]
                if first_word + end < end_word
                else text_end
            )
            if position == text_end:
                prefix = prefix.rstrip()
            elif (
                start
                and b"\n" in self.data[self.ends[first_word + end - 1] : position]
                and not prefix.endswith(b"\n")
            ):
                prefix = prefix.rstrip() + b"\n"
            pieces.append(prefix)
        return b"".join([*pieces, self.data[position:text_end]]).decode(
            errors="replace"
        )
