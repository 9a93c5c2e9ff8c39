"""Tokenizer loading and batch encoding that produces exactly the same ids as the underlying library.

Most tokenizers never merge a word with the following space. Such a space is a *safe boundary*: the parts on
either side can be encoded separately. This bounds the work on a long text and lets each worker cache
token ids per word, so the library is only called on cache misses.
"""

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from footfall.llm.batches import (
    slice_by_bytes,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    to_string_array,
)

# Pre-tokenizer patterns, as written in tokenizer files, that never include a trailing space in a word.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_LOCAL_NORMALISERS = ("NFC", "NFD", "Lowercase")
_SPACE_COLLAPSE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# UTF-8 encodings of non-ASCII whitespace, as big-endian integers. U+180E is whitespace in older Unicode versions.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(codepoint).encode())
    for codepoint in range(0x80, 0x3001)
    if chr(codepoint).isspace() or codepoint == 0x180E
]

_MAX_CACHED_LENGTH = 40
_LIBRARY_BATCH_BYTES = 16 << 10


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with each task so executors do not need a local copy."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a tokenizers (.json) or sentencepiece (.model) file."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that follow a character other than whitespace or a control code."""
    spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    multibyte = np.flatnonzero(data[spaces - 1] >= 0x80)
    tail = sum(
        data.take(spaces[multibyte] - lag, mode="clip").astype(np.int64)
        << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    return np.delete(
        spaces,
        multibyte[
            np.isin(tail, _MULTIBYTE_SPACES) | np.isin(tail & 0xFFFF, _MULTIBYTE_SPACES)
        ],
    )


def split_safely(
    texts: pa.StringArray, part_bytes: int = 1, marks: str = ""
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at one safe boundary per `part_bytes`, and between a-z and any of `marks`, without copying.

    Returns the parts and their offsets: the index of each text's first part, followed by the total part count.
    """
    data, offsets = get_string_buffers(texts)
    split_points = _safe_boundaries(data)
    if part_bytes > 1:
        split_points = split_points[np.diff(split_points // part_bytes, prepend=0) > 0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    for mark in marks:
        preceding = np.flatnonzero(data[1:] == ord(mark))
        is_boundary[
            preceding[(data[preceding] >= ord("a")) & (data[preceding] <= ord("z"))] + 1
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Encoder:
    """Encodes batches of texts into lists of token ids, with a per-word cache.

    `separable` indicates whether texts can be split at safe boundaries. `marks` lists punctuation that the tokenizer
    never merges with a preceding letter. The cache holds at most `capacity` words, at about 40 bytes each.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], Iterable[list[int]]],
        n_ids: int,
        separable: bool,
        marks: str = "",
        capacity: int = 1_500_000,
    ):
        self.n_ids = n_ids
        self.separable = separable
        self.capacity = capacity
        self._encode_batch = encode_batch
        self._marks = marks
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        distinct_ids, part_indices, offsets = self._encode_parts(texts)
        ids = distinct_ids.take(part_indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text without materialising its full list of ids."""
        distinct_ids, part_indices, offsets = self._encode_parts(texts)
        return np.diff(
            lengths_to_offsets(distinct_ids.value_lengths().to_numpy()[part_indices])[
                offsets
            ]
        )

    def _encode_parts(
        self, texts: pa.StringArray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids of the distinct parts, each part's index into them, and each text's part offset."""
        parts, offsets = (
            split_safely(texts, marks=self._marks)
            if self.separable
            else (texts, np.arange(len(texts) + 1))
        )
        parts = parts.dictionary_encode()
        cache_hits = pc.index_in(self._known["word"], parts.dictionary)
        is_new = np.ones(len(parts.dictionary), bool)
        cached_indices = cache_hits.drop_null().to_numpy()
        is_new[cached_indices] = False
        new_words = parts.dictionary.filter(is_new)
        new_ids = self._ask_library(new_words)
        distinct_ids = pa.concat_arrays(
            [*self._known["ids"].filter(cache_hits.is_valid()).chunks, new_ids]
        )
        self._remember(new_words, new_ids)
        row_indices = np.empty(len(distinct_ids), np.int32)
        row_indices[np.append(cached_indices, np.flatnonzero(is_new))] = np.arange(
            len(distinct_ids)
        )
        return distinct_ids, row_indices[parts.indices.to_numpy()], offsets

    def _ask_library(self, words: pa.StringArray) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for batch in slice_by_bytes(words, _LIBRARY_BATCH_BYTES):
            for token_ids in self._encode_batch(
                words[batch].to_numpy(zero_copy_only=False).tolist()
            ):
                ids.extend(token_ids)
                offsets.append(len(ids))
        return to_list_array(np.frombuffer(ids, np.int32), np.array(offsets))

    def _remember(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_LENGTH)
        new_entries = pa.record_batch([words, ids], self._known.schema).filter(
            is_cacheable
        )[: self.capacity // 2]
        batches = self._known.to_batches()
        # Evict the newest entries first, since frequent words tend to be cached early.
        while sum(map(len, batches)) + len(new_entries) > self.capacity:
            batches.pop()
        if batches and len(batches[-1]) < self.capacity // 100:
            new_entries = pa.concat_batches([batches.pop(), new_entries])
        self._known = pa.Table.from_batches([*batches, new_entries])


def _flatten_steps(stage: dict | None, key: str) -> list[dict]:
    if stage is None:
        return []
    return (
        [step for child in stage[key] for step in _flatten_steps(child, key)]
        if key in stage
        else [stage]
    )


def _is_separable(config: dict) -> bool:
    """Check whether the tokenizer config is known to support splitting at safe boundaries."""
    normalisers = _flatten_steps(config["normalizer"], "normalizers")
    splitters = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = config["added_tokens"]
    if (
        not splitters
        or config["model"].get("dropout")
        or any(step.get("add_prefix_space") for step in splitters)
    ):
        return False
    if any(
        " " in tok["content"]
        or tok["rstrip"]
        or tok["normalized"]
        or tok["single_word"]
        for tok in added_tokens
    ):
        return False
    first_splitter = splitters[0]
    keeps_spaces = first_splitter["type"] == "ByteLevel" and first_splitter["use_regex"]
    drops_spaces = first_splitter["type"] == "Whitespace" or (
        first_splitter["type"] == "Split"
        and first_splitter["pattern"].get("Regex") in _WORD_PATTERNS
        and (first_splitter["behavior"], first_splitter["invert"]) == ("Removed", True)
    )
    return (
        (keeps_spaces or drops_spaces)
        and all(step["type"] == "ByteLevel" for step in splitters[1:])
        and all(
            step["type"] in _LOCAL_NORMALISERS
            or drops_spaces
            and step == _SPACE_COLLAPSE
            for step in normalisers
        )
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return an encoder that does not add special tokens, truncate or pad. Cached per worker across tasks."""
    if vocabulary.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return Encoder(
            lambda texts: model.encode(texts, num_threads=1),
            model.get_piece_size(),
            separable=False,
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(vocabulary.content)
    return Encoder(
        lambda texts: (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ),
        max(tokenizer.get_vocab().values()) + 1,
        _is_separable(config),
        "".join(
            mark
            for mark in ".,"
            if not any(mark in token["content"] for token in config["added_tokens"])
        ),
    )
