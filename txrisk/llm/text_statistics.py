"""Language-agnostic document statistics, computed per batch on the executors."""

import string

import numpy as np
import pyarrow as pa

from txrisk.llm.words import Words, negated_byte_class, byte_class, ngram_hashes

STATISTICS = (
    "word_count",
    "mean_word_bytes",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "short_word_share",
    "symbol_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)

LETTERS = byte_class(string.ascii_letters, beyond_ascii=True)
CAPITALS = byte_class(string.ascii_uppercase)
_DIGITS = byte_class(string.digits)
_SENTENCE_ENDS = byte_class(".!?")
_SYMBOLS = byte_class("".join(set(string.punctuation) - set(".,'\"-()")))


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, clamping the denominator to at least 1 to avoid division by zero."""
    return numerator / np.maximum(denominator, 1)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. All values are 0 for a null or empty text."""
    words = Words.of(texts)
    lines = Words.of(texts, negated_byte_class("\r\n"))
    raw_bytes = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    word_counts = words.counts
    text_indices = words.text_numbers
    word_sizes = words.ends - words.starts
    non_space_counts = np.bincount(text_indices, word_sizes, len(texts))
    letter_counts = words.count_bytes(LETTERS)
    starts_with_symbol = np.frombuffer(_SYMBOLS, bool)[raw_bytes[words.starts]]

    distinct_words, top_word_counts = _distinct_and_max_counts(
        hashes, text_indices, len(texts)
    )
    within_text = text_indices[:-2] == text_indices[2:]
    distinct_trigrams, _ = _distinct_and_max_counts(
        ngram_hashes(hashes, 3)[within_text], text_indices[2:][within_text], len(texts)
    )
    distinct_lines, _ = _distinct_and_max_counts(
        lines.hashes(), lines.text_numbers, len(texts)
    )
    punctuated_lines = lines.count_words(
        np.frombuffer(_SENTENCE_ENDS, bool)[raw_bytes[lines.ends - 1]]
    )
    return {
        "word_count": word_counts.astype(float),
        "mean_word_bytes": safe_divide(non_space_counts, word_counts),
        "letter_share": safe_divide(letter_counts, non_space_counts),
        "capital_share": safe_divide(words.count_bytes(CAPITALS), letter_counts),
        "digit_share": safe_divide(words.count_bytes(_DIGITS), non_space_counts),
        "symbol_share": safe_divide(words.count_bytes(_SYMBOLS), non_space_counts),
        "sentence_ends_per_word": safe_divide(
            words.count_bytes(_SENTENCE_ENDS), word_counts
        ),
        "short_word_share": safe_divide(
            words.count_words((word_sizes <= 3) & ~starts_with_symbol), word_counts
        ),
        "symbol_word_share": safe_divide(
            words.count_words(starts_with_symbol), word_counts
        ),
        "distinct_word_share": safe_divide(distinct_words, word_counts),
        "top_word_share": safe_divide(top_word_counts, word_counts),
        "stutter_share": safe_divide(
            words.count_words(
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ),
            word_counts,
        ),
        "distinct_trigram_share": safe_divide(distinct_trigrams, word_counts - 2),
        "words_per_line": safe_divide(word_counts, lines.counts),
        "distinct_line_share": safe_divide(distinct_lines, lines.counts),
        "finished_line_share": safe_divide(punctuated_lines, lines.counts),
    }


def _distinct_and_max_counts(
    hashes: np.ndarray, text_indices: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys, counts = np.unique(
        (text_indices << 32) | (hashes >> 32).astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(text_count, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=text_count), max_counts
