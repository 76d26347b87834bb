"""Dense document-level toxicity features, computed per batch on the executors.

A lexicon is a list of terms. A term is either a whole word or a stem followed by ``*``, which matches any longer
word with that prefix.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.text_statistics import CAPITALS, LETTERS, safe_divide
from txrisk.llm.words import Words, byte_class, sizes_to_offsets

FEATURES = (
    "hit_count",
    "hit_density",
    "listed_density",
    "learned_density",
    "peak_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_share",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_word_rate",
    "obfuscated_hit_rate",
    "spaced_letter_rate",
)

# Common English insults and profanity. Terms for other languages are learned from labels or supplied by the caller.
INSULTS = tuple(
    """asshole assholes bastard bastards bitch bitches clown clowns cretin cretins disgusting dumb dumbass fool fools
    fuck fuck* idiot idiot* imbecile imbeciles jerk jerks loser losers moron moron* pathetic scum scumbag shit shitty
    stupid trash ugly useless worthless""".split()
)

# Second-person words in English, German, French and Spanish.
_SECOND_PERSON = """you your yours yourself yourselves u ur du dich dir dein deine euch
    tu toi vous votre vos tú tus usted ustedes vosotros""".split()

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "",
}

_WORD_BYTES = byte_class(
    string.ascii_letters + string.digits + "@$!*", beyond_ascii=True
)
_TRIM_CHARS = "!*“”„‘’«»¡¿…–— "
_OBFUSCATION_PATTERN = r"[013457@$!*]\pL|\pL[013457]$"

_STEM_LENGTHS = range(3, 11)
_PEAK_WINDOW_WORDS = 50

# A term that occurs less than once per this many words is treated as incidental and carries no signal.
_WORDS_PER_MENTION = 200


def _normalize_words(raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return trimmed, lowercased words with leetspeak decoded, and a mask of those that were obfuscated."""
    words = pc.utf8_lower(
        pc.utf8_ltrim(pc.utf8_rtrim(raw_words, _TRIM_CHARS + "@$"), _TRIM_CHARS)
    )
    obfuscated_mask = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    decoded = words.filter(obfuscated_mask)
    for leet_char, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    return pc.replace_with_mask(words, obfuscated_mask, decoded), _to_numpy_mask(
        obfuscated_mask
    )


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _match_lexicon(words: pa.Array, lexicon: Sequence[str]) -> np.ndarray:
    is_match = _to_numpy_mask(pc.is_in(words, pa.array(lexicon, words.type)))
    if stems := [rf"\Q{term[:-1]}\E" for term in lexicon if term.endswith("*")]:
        is_match |= _to_numpy_mask(
            pc.match_substring_regex(words, f"^(?:{'|'.join(stems)}).")
        )
    return is_match


def text_terms(texts: pa.Array, listed: Sequence[str] = ()) -> pa.Array:
    """Return each text's distinct terms that meet the minimum term frequency or appear in ``listed``."""
    words = Words.of(texts, _WORD_BYTES)
    codes, vocabulary = words.vocabulary()
    normalized = _normalize_words(vocabulary)[0].cast(pa.string())
    word_lengths = pc.utf8_length(normalized)
    forms = [pc.if_else(pc.greater(word_lengths, 0), normalized, None)]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(word_lengths, length), stems, None))
    terms = pa.concat_arrays(forms).dictionary_encode()

    term_codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), len(normalized))[:, codes]
    )
    pairs, term_counts = np.unique(
        ((words.text_numbers << 32) | term_codes)[term_codes >= 0], return_counts=True
    )
    is_listed = _to_numpy_mask(
        pc.is_in(terms.dictionary, pa.array(listed, pa.string()))
    )
    pairs = pairs[
        (term_counts * _WORDS_PER_MENTION >= words.counts[pairs >> 32])
        | is_listed[pairs & 0xFFFFFFFF]
    ]
    offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return pa.LargeListArray.from_arrays(
        offsets, terms.dictionary.take(pairs & 0xFFFFFFFF)
    )


def extract_toxicity_features(
    texts: pa.Array, listed: Sequence[str], learned: Sequence[str]
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text using both lexicons. All values are 0 for a null or empty text."""
    words = Words.of(texts, _WORD_BYTES)
    word_counts = words.counts
    text_indices = words.text_numbers
    codes, vocabulary = words.vocabulary()
    normalized, obfuscated_mask = _normalize_words(vocabulary)
    is_listed, is_learned, is_second_person = (
        _match_lexicon(normalized, terms)[codes]
        for terms in (listed, learned, _SECOND_PERSON)
    )
    is_hit = is_listed | is_learned
    is_obfuscated = obfuscated_mask[codes]
    is_single_byte = words.ends - words.starts == 1

    def word_rate(mask: np.ndarray) -> np.ndarray:
        return safe_divide(words.count_words(mask), word_counts)

    def max_over_hits(values: np.ndarray) -> np.ndarray:
        max_per_text = np.zeros(len(texts))
        np.maximum.at(max_per_text, text_indices[is_hit], values)
        return max_per_text

    # Offset positions by text index so that cross-text distances always exceed within-text distances.
    hit_positions, pronoun_positions = (
        np.flatnonzero(mask) + (text_indices[mask] << 33)
        for mask in (is_hit, is_second_person)
    )
    pronoun_positions = np.concatenate([[-np.inf], pronoun_positions, [np.inf]])
    next_indices = np.searchsorted(pronoun_positions, hit_positions)
    distances = np.minimum(
        pronoun_positions[next_indices] - hit_positions,
        hit_positions - pronoun_positions[next_indices - 1],
    )
    features = {
        "hit_count": words.count_words(is_hit),
        "hit_density": word_rate(is_hit),
        "listed_density": word_rate(is_listed),
        "learned_density": word_rate(is_learned),
        "peak_density": max_over_hits(
            (
                hit_positions.searchsorted(hit_positions + _PEAK_WINDOW_WORDS)
                - np.arange(len(hit_positions))
            )
            / _PEAK_WINDOW_WORDS
        ),
        "second_person_rate": word_rate(is_second_person),
        "second_person_proximity": max_over_hits(
            (distances < 2**32) / np.maximum(distances, 1)
        ),
        "capital_share": safe_divide(
            words.count_bytes(CAPITALS), words.count_bytes(LETTERS)
        ),
        "shouted_word_rate": word_rate(
            _to_numpy_mask(pc.utf8_is_upper(vocabulary))[codes] & ~is_single_byte
        ),
        "exclamation_rate": safe_divide(
            words.count_bytes(byte_class("!?")), word_counts
        ),
        "punctuation_rate": safe_divide(
            words.count_bytes(byte_class(string.punctuation)), word_counts
        ),
        "obfuscated_word_rate": word_rate(is_obfuscated),
        "obfuscated_hit_rate": word_rate(is_obfuscated & is_hit),
        "spaced_letter_rate": word_rate(
            is_single_byte[:-2]
            & is_single_byte[1:-1]
            & is_single_byte[2:]
            & (text_indices[:-2] == text_indices[2:])
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])
