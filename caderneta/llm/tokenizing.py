"""Tokenize full texts in bounded chunks on the executors, using a tokenizer file from the `tokenizers` library."""

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caderneta.llm.batches import chunk_by_cost

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CHUNK_BYTES = 4 << 20
_CACHED_WORDS = 1_200_000
_SLOT_BITS = 22
_WORDS_PER_CALL = 256

# Words made of these Latin-1 letters are unaffected by normalisation and splitting, which dominate tokenization time.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_COMBINING_MARK_PATTERN = "[\u0300-\u036f]"
_LETTER, _PUNCTUATION = 1, 2
_BYTE_CLASS_TABLE = bytes(
    (
        _LETTER
        if char in string.ascii_letters
        else _PUNCTUATION if char in string.punctuation else 0
    )
    for char in map(chr, range(256))
)
_PROBE_TEXT = "One, TWO!?\n\nÉtés Straße. 34\t\u0301five it's 'tis "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token id.

    `by_word` enables a per-worker cache so that each distinct word needs encoding only once, giving the same ids
    several times faster. It requires a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file on the driver. It is serialized with the tasks, so executors need no local copy."""
        vocabulary = cls(Path(path).read_text("utf-8"), end_id, by_word)
        encoder = _get_encoder(vocabulary)
        probe = pa.array([_PROBE_TEXT])
        if by_word and encoder.encode_by_word(probe) != encoder.encode_whole(probe):
            raise ValueError(f"The tokenizer {path} cannot be applied word by word")
        return vocabulary

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian unsigned dtype (2 or 4 bytes) that fits every token id."""
        max_id = max(self.end_id, *_get_encoder(self).tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield consecutive batch slices with each row's token ids, ending in `end_id`. `text` must be non-null."""
        encoder = _get_encoder(self)
        for batch in batches:
            for rows in chunk_by_cost(
                pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                texts = batch["text"][rows].cast(pa.string())
                ids = (
                    encoder.encode_by_word(texts)
                    if self.by_word
                    else encoder.encode_whole(texts)
                )
                offsets = ids.offsets.to_numpy()
                ids_with_end = np.insert(
                    ids.values.to_numpy(), offsets[1:], self.end_id
                )
                yield batch[rows], pa.ListArray.from_arrays(
                    offsets + np.arange(len(offsets), dtype=np.int32), ids_with_end
                )


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the jobs' lowercasing word-level BPE from `folder`, falling back to `TOKENIZER_DIR`. The end id is 1."""
    return Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        1,
        by_word=True,
    )


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` as little-endian unsigned 32-bit integers, regardless of their stored dtype."""
    return zlib.crc32(ids.astype("<u4"))


class _Encoder:
    """Tokenizer wrapper that supports whole-text and cached word-by-word encoding."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_tokens = (
            re.escape(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self._delicate = "|".join(
            [_COMBINING_MARK_PATTERN, *(f"(?i:{token})" for token in special_tokens)]
        )
        self._word_cache = _WordCache(self.tokenizer)

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings], TOKEN_IDS_TYPE
        )

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        # Skip normalisation for texts with special tokens or combining marks; both are sensitive to case and spacing.
        normalized = pc.if_else(
            pc.match_substring_regex(texts, self._delicate),
            texts,
            _normalize_texts(texts),
        )
        word_lists = pc.ascii_split_whitespace(normalized)
        _, byte_offsets, ids = self._word_cache.look_up(word_lists.values).buffers()
        offsets = np.frombuffer(byte_offsets, np.int32)[word_lists.offsets] // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids, np.int32, offsets[-1])
        )


class _WordCache:
    """Bounded cache mapping words to their token ids, stored as packed 32-bit integers.

    Each hash slot points to its most recently inserted entry. Lookups compare the stored word, so a hash collision
    only causes a cache miss.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._clear()

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding each distinct cache miss once."""
        if len(self._words) > _CACHED_WORDS:
            self._clear()
        slots = _hash_to_slots(words)
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        new_words = words.take(misses).dictionary_encode()
        self._places[slots[misses]] = indices[misses] = self._add(new_words.dictionary)[
            new_words.indices
        ]
        return self._ids.take(indices)

    def _clear(self) -> None:
        self._places, self._words, self._ids = (
            np.zeros(1 << _SLOT_BITS, np.int32),
            pa.array([""]),
            pa.array([b""]),
        )

    def _add(self, words: pa.Array) -> np.ndarray:
        is_plain = np.asarray(pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$"))
        plain = words.filter(is_plain)
        other = words.filter(~is_plain)
        indices = (
            len(self._words)
            + np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum())
            - 1
        )
        ids = [
            *map(self._encode_plain, _batch_words(plain)),
            *map(self._encode_any, _batch_words(other)),
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, plain, other]
        ), pa.concat_arrays([self._ids, *ids])
        return indices

    @cached_property
    def _model_spelling(self) -> dict[int, str]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        } | {ord(" "): " "}

    def _encode_plain(self, words: list[str]) -> pa.Array:
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self._model_spelling).split(" "),
            )
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        return _to_binary_array(ids, np.cumsum([0, *map(len, tokens)]))

    def _encode_any(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return _to_binary_array(np.array(encoding.ids, np.int32), offsets)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each word to a cache slot using a multiplicative hash of its first and last eight bytes."""
    _, offset_buffer, data = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(words) + 1)
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    starts = offsets[:-1]
    excess_bits = (8 * (8 - np.diff(offsets)).clip(min=0)).astype(np.uint8)
    head = byte_windows[starts] << excess_bits
    tail = byte_windows[np.maximum(offsets[1:] - 8, starts)] << excess_bits
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    return (
        ((head >> excess_bits) * golden_ratio + (tail >> 7)) * golden_ratio
        >> 64 - _SLOT_BITS
    ).view(np.int64)


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield np.asarray(words[start : start + _WORDS_PER_CALL]).tolist()


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * offsets.astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space wherever punctuation follows an ASCII letter."""
    _, offset_buffer, data_buffer = pc.ascii_lower(texts).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = data_buffer.to_pybytes()
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    boundaries = (
        np.flatnonzero(
            (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _PUNCTUATION)
        )
        + 1
    )
    spaced_data = np.insert(np.frombuffer(data, np.uint8), boundaries, ord(" "))
    shifted_offsets = (offsets + np.searchsorted(boundaries, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(shifted_offsets), pa.py_buffer(spaced_data)
    )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary.definition)
