"""Exact word, character and repetition counts over full texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lowtide.llm.batches import (
    TextSplits,
    factorize,
    segment_sums,
    split_lines,
    split_words,
)

# Windows of 1, 2 and 4 words are merged pairwise to build the 8-word windows checked for repeats.
WINDOW_HALF_SIZES = (1, 2, 4)
REPEAT_WINDOW = 8
SHORT_WORD_CHARS = 3

CHARACTER_GROUPS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_shouts": "!?",
    "n_punctuation": string.punctuation,
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_GROUPS,
)
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` of each text. All counts are 0 for a text without words.

    ``n_echo_words`` counts words equal to the previous word. ``n_repeat_words`` counts words in an
    eight-word window that occurs more than once in the text. Blank lines are ignored, and
    ``n_dup_lines`` counts each occurrence of a line after its first.
    """
    words = split_words(texts)
    lines = split_lines(texts)
    word_codes = _factorize_per_text(words)
    word_lengths = pc.utf8_length(words.values).to_numpy()
    word_metrics = {
        "word_chars": word_lengths,
        "n_short_words": word_lengths <= SHORT_WORD_CHARS,
        "n_distinct_words": _is_first_occurrence(word_codes),
        "n_echo_words": np.diff(word_codes, prepend=-1) == 0,
        "n_repeat_words": _is_in_repeated_window(word_codes),
    }
    return {
        "n_words": words.counts,
        **{
            name: segment_sums(values, words.counts)
            for name, values in word_metrics.items()
        },
        "n_lines": lines.counts,
        "n_dup_lines": segment_sums(
            ~_is_first_occurrence(_factorize_per_text(lines)), lines.counts
        ),
        **_count_character_groups(texts),
    }


def _factorize_per_text(splits: TextSplits) -> np.ndarray:
    """Assign an integer code to each distinct (text, value) pair, in order of first appearance."""
    return factorize(splits.owners * len(splits.values) + factorize(splits.values))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _is_in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Flag the words covered by a window that occurs more than once in the same text.

    Windows are factorized rather than hashed, so there are no collisions. A window that crosses a
    text boundary contains codes from both texts, so it occurs only once.
    """
    n_words = len(word_codes)
    window_codes = word_codes
    for half_size in WINDOW_HALF_SIZES:
        window_codes = factorize(
            window_codes[:-half_size] * n_words + window_codes[half_size:]
        )
    repeat_starts = np.flatnonzero(np.bincount(window_codes)[window_codes] > 1)
    is_covered = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _count_character_groups(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.binary())
    bin_indices = np.repeat(
        np.arange(len(texts)) * 256, pc.binary_length(encoded).to_numpy()
    )
    bin_indices += np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    return {
        name: byte_counts[:, list(characters.encode())].sum(axis=1)
        for name, characters in CHARACTER_GROUPS.items()
    }
