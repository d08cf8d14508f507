"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import math
import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lyricmill.llm.blocks import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    releasing_memory,
    rebatch_by_size,
)
from lyricmill.operators.partitioning import estimate_source_bytes
from lyricmill.session import get_task_slots

_BLOCK_BYTES = 3 * 2**19
_CACHE_BYTES = 64 * 2**20
_SOURCE_BYTES_PER_TASK = 96 * 2**20
_STRINGS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)

_PROBE_TEXT = (
    "It's  a test.Of 3.5,\n\n of the 12 345 cuts  in ́ ΟΔΟΣ texts . 語 'll \t end "
)


class EncodedBlock(NamedTuple):
    """Token ids of consecutive documents. Document `i` is `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextEncoder:
    """A serializable tokenizer for Spark tasks that appends `end_id` to every document.

    Attributes:
        definition: the contents of the tokenizer's JSON file.
        by_words: tokenize each distinct word once per task, which is several times faster. This is
            exact as long as no token spans a word and a following space, comma or period, as in
            byte-level and word-level BPE. If the tokenizer fails a check on a probe text, encoding
            falls back to whole texts.
        plain_special_tokens: treat special token strings in the input as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    by_words: bool = True
    plain_special_tokens: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None, **options
    ) -> TextEncoder:
        """Load a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, **options)

    def id_type(self) -> np.dtype:
        """Return uint16 if every token id fits in it, otherwise uint32."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    @releasing_memory
    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBlock]:
        """Encode batches of `doc_id` and non-null `text`, in order, as little-endian 32-bit ids."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = None
        for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            cache = cache or _WordCache(self._tokenizer(), self.by_words)
            ids, offsets = cache.encode(block["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                "<u4", copy=False
            )
            yield EncodedBlock(
                block["doc_id"].to_numpy(),
                terminated_ids,
                lengths_to_offsets(np.diff(offsets) + 1),
            )

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_special_tokens
        return tokenizer


def count_encoding_tasks(texts: DataFrame) -> int:
    """Return the number of encoding tasks, kept low because each warms up its own word cache."""
    num_tasks = math.ceil(estimate_source_bytes(texts) / _SOURCE_BYTES_PER_TASK)
    return max(num_tasks, get_task_slots(texts.sparkSession))


class _WordCache:
    """A per-task cache of token ids by word, cleared whenever it exceeds `_CACHE_BYTES`."""

    def __init__(self, tokenizer: Tokenizer, by_words: bool):
        self._tokenizer = tokenizer
        self._by_words = by_words
        self._forget()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        self._by_words &= (
            self.encode(probe)[0].tolist() == self._tokenize(probe)[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and each text's offset into them."""
        if not self._by_words:
            text_ids = self._tokenize(texts)
            return text_ids.values.to_numpy(), text_ids.offsets.to_numpy()
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Probing a hash table of the block's words is cheaper than building one for the full cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(new_words.cast(pa.string()))]
        )
        # Arrow's memory pool would retain the old buffers even though they are too small to reuse.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _tokenize(self, strings: pa.Array) -> pa.LargeListArray:
        list_type = pa.large_list(pa.uint32())
        id_arrays = [pa.array([], list_type)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(id_arrays)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = self._tokenize(pa.array([], pa.string()))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and unambiguous word boundaries.

    A word ends at a space after non-whitespace, or at a comma or period after an ASCII letter or
    digit.
    """
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[spaces - 1]
    second_prev_byte = data[spaces - 2]
    may_be_unicode_space = (prev_byte >= 0x80) & np.isin(
        second_prev_byte, _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev_byte > 0x20) & ~may_be_unicode_space]] = True
    is_boundary[punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
