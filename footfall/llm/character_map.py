"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from footfall.llm.batches import lengths_to_offsets

SPACE = 0x20
SPACE_MARK = "▁"
_MARK_BYTES = SPACE_MARK.encode()


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over UTF-8, followed by null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.replacements = np.frombuffer(charsmap[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._value = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )

    def longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and replacement offset of the longest rule matching at each byte.

        The trie traversal is vectorised across all start positions and advances one byte per iteration.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(data)), np.int32)
        if not len(self._label):
            return match_lengths, replacement_offsets
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        nodes, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            next_bytes = data.take(starts + depth, mode="clip")
            nodes = self._children[nodes] ^ next_bytes
            is_match = (self._label.take(nodes, mode="clip") == next_bytes) & (
                starts + depth < len(data)
            )
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            has_leaf = self._ends_rule[nodes]
            match_lengths[starts[has_leaf]], replacement_offsets[starts[has_leaf]] = (
                depth,
                self._value[self._children[nodes[has_leaf]]],
            )
        return match_lengths, replacement_offsets

    def replacement_lengths(self, offsets: np.ndarray) -> np.ndarray:
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets


class Normaliser:
    """Applies a model's character map and whitespace rules. Spaces stay unescaped and `SPACE_MARK` becomes a space."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        if not spec.escape_whitespaces:
            raise ValueError("models that leave spaces unescaped are not supported")
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._squeezes = spec.remove_extra_whitespaces
        self._space_after = (
            spec.add_dummy_prefix and model.trainer_spec.treat_whitespace_as_suffix
        )
        self._space_before = spec.add_dummy_prefix and not self._space_after
        user_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its alignment: the offset in `text` of each byte, plus the end offset."""
        data, alignment, content_start = self._rewrite(text)
        if self._squeezes:
            data, alignment = _collapse_spaces(data, alignment)
        else:
            content_start = 0
        has_content = content_start < len(text)
        if has_content and self._space_before:
            data = np.concatenate([np.uint8([SPACE]), data])
            alignment = np.concatenate([np.int32([content_start]), alignment])
        data, alignment = _replace_marks_with_spaces(data, alignment)
        normalised = data.tobytes()
        alignment = np.concatenate([alignment, np.int32([len(text)])])
        if self._squeezes:
            normalised = normalised.rstrip(b" ")
            alignment = alignment[: len(normalised) + 1]
        if has_content and self._space_after:
            return normalised + b" ", np.concatenate([alignment, alignment[-1:]])
        return normalised, alignment

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules by greedy longest-prefix matching, leaving user-defined symbols unchanged.

        Returns the new bytes, their source offsets, and the offset of the first prefix not mapped to a single space.
        """
        data = np.frombuffer(text, np.uint8)
        positions = np.arange(len(data), dtype=np.int32)
        alignment = (
            positions
            if text.isascii()
            else np.maximum.accumulate(positions * ((data & 0xC0) != 0x80))
        )
        match_lengths, replacement_offsets = self._map.longest_matches(data)
        for symbol in self._protected.finditer(text) if self._protected else ():
            match_lengths[symbol.start()], replacement_offsets[symbol.start()] = (
                len(symbol[1]),
                -1,
            )
        if not match_lengths.any():
            return data, alignment, len(text) - len(text.lstrip(b" "))

        match_starts = _leftmost_matches(match_lengths)
        rule_starts = match_starts[replacement_offsets[match_starts] >= 0]
        match_ends = np.zeros(len(data), np.int32)
        match_ends[match_starts] = match_starts + match_lengths[match_starts]
        # Input byte i emits `widths[i]` bytes, copied from offset `sources[i]` in the combined text and replacements.
        widths = (np.maximum.accumulate(match_ends) <= positions).astype(np.int32)
        sources = positions.copy()
        widths[match_starts] = match_lengths[match_starts]
        is_prefix = widths > 0
        widths[rule_starts], sources[rule_starts] = (
            self._map.replacement_lengths(replacement_offsets[rule_starts]),
            len(data) + replacement_offsets[rule_starts],
        )
        buffer = np.concatenate([data, self._map.replacements])
        output_offsets = lengths_to_offsets(widths)
        gather_indices = np.repeat(sources - output_offsets[:-1], widths) + np.arange(
            output_offsets[-1]
        )
        content_start = positions[
            is_prefix & ((widths != 1) | (buffer[sources] != SPACE))
        ].min(initial=len(text))
        return buffer[gather_indices], np.repeat(alignment, widths), content_start


def _leftmost_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts = np.flatnonzero(match_lengths)
    ends = starts + match_lengths[starts]
    is_selected = np.ones(len(starts), bool)
    for index in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[index]:
            is_selected[index + 1 : np.searchsorted(starts, ends[index])] = False
    return starts[is_selected]


def _collapse_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from the text and from any replacement that follows a space."""
    positions = np.arange(len(data))
    last_non_space = np.maximum.accumulate(np.where(data != SPACE, positions, -2))
    replacement_start = np.searchsorted(alignment, alignment)
    keep_mask = last_non_space >= replacement_start - 1
    return data[keep_mask], alignment[keep_mask]


def _replace_marks_with_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mark_starts = np.array(
        [match.start() for match in re.finditer(_MARK_BYTES, data.tobytes())], np.int64
    )
    if not len(mark_starts):
        return data, alignment
    data, continuation_indices = data.copy(), np.concatenate(
        [mark_starts + 1, mark_starts + 2]
    )
    data[mark_starts] = SPACE
    return np.delete(data, continuation_indices), np.delete(
        alignment, continuation_indices
    )
