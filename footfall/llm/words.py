"""Word splitting on ASCII whitespace, and hashing of word n-grams."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.batches import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    to_string_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Odd multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of the words in all texts, and the offsets at which each text's words start."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def filter_words(texts: pa.StringArray, keep_word: np.ndarray) -> pa.StringArray:
    """Remove the words where `keep_word` is false, along with their trailing whitespace."""
    data, offsets = get_string_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] & ~in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    keep_part = np.ones(len(boundaries) - 1, bool)
    keep_part[in_word[boundaries[:-1]]] = keep_word
    parts = to_list_array(
        to_string_array(data, boundaries).filter(keep_part),
        lengths_to_offsets(keep_part)[np.searchsorted(boundaries, offsets)],
    )
    return pc.binary_join(parts, "")


def word_hashes(words: pa.StringArray, lanes: int) -> np.ndarray:
    """Return `lanes` (one or two) rows of independent 64-bit hashes, with one column per word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T[:lanes]
        .take(encoded.indices.to_numpy(), axis=1)
    )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and text index of each `width`-word window that lies within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(text_indices))
        + np.repeat(offsets[:-1] - lengths_to_offsets(counts)[:-1], counts),
        text_indices,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` consecutive columns by recursively combining half-width hashes."""
    if width == 1:
        return hashes
    half_width = width // 2
    half_hashes = window_hashes(hashes, half_width)
    combined = _combine_hashes(
        half_hashes[:, :-half_width], half_hashes[:, half_width:]
    )
    return (
        _combine_hashes(combined[:, :-1], hashes[:, width - 1 :])
        if width % 2
        else combined
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GAMMA + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(texts: pa.StringArray, width: int) -> pa.ListArray:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(
        word_hashes(words, lanes=1), np.repeat(offsets[1:], padding), 0, axis=1
    )
    starts, text_indices = window_starts(lengths_to_offsets(counts + padding), width)
    shingles = window_hashes(hashes, width)[0, starts].view(np.int64)
    shingle_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, stop in itertools.pairwise(shingle_offsets):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(text_indices, shingles)
    return to_list_array(
        shingles[distinct_mask], lengths_to_offsets(distinct_mask)[shingle_offsets]
    )
