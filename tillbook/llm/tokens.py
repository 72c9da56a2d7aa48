"""Encode texts as token ids packed into little-endian unsigned 32-bit integers."""

import struct
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4

_GAPS, _STOPS = " \n", ".,"
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_ENCODE_BATCH_SIZE = 256


def packed_ids(ids: list[int]) -> bytes:
    """Pack token ids into their binary storage format."""
    return struct.pack(f"<{len(ids)}I", *ids)


class CachingEncoder:
    """A `tokenizers` wrapper that caches token ids per word when doing so doesn't change the output.

    Byte-level BPE never merges across word boundaries. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        # A byte-level token has one character per input byte, so its length is its width in bytes.
        self._widths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or set(token.content) & set(_GAPS + _STOPS)
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed token ids, without adding special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_word:
            return [self._encode_one(text) for text in texts.to_pylist()]
        text_offsets, data = _offsets_and_bytes(texts)
        word_offsets = np.sort(
            np.concatenate(
                [
                    text_offsets,
                    _find_word_boundaries(data, text_offsets[0], text_offsets[-1]),
                ]
            )
        )
        segments = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = segments.dictionary_encode()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        self._encode_together(
            [
                word
                for word in distinct_words
                if word not in self._known and _is_batchable(word)
            ]
        )
        ids = pa.array(
            [
                self._known.get(word) or self._encode_one(word)
                for word in distinct_words
            ],
            pa.large_binary(),
        )
        id_offsets, id_buffer = _offsets_and_bytes(ids.take(words.indices))
        return [
            id_buffer[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
            )
        ]

    def _encode_together(self, words: list[str]) -> None:
        """Encode and cache new words, concatenating them because call overhead costs as much as encoding a word."""
        for batch_start in range(0, len(words), _ENCODE_BATCH_SIZE):
            batch = words[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            ids = self._tokenizer.encode_batch_fast(
                ["".join(batch)], add_special_tokens=False
            )[0].ids
            token_ends = np.cumsum(self._widths[ids])
            word_ends = np.cumsum([len(word.encode()) for word in batch])
            if token_ends[-1] == word_ends[-1]:
                packed, ends = packed_ids(ids), ID_BYTES * np.searchsorted(
                    token_ends, word_ends, "right"
                )
                self._known.update(
                    zip(
                        batch,
                        (
                            packed[start:end]
                            for start, end in pairwise([0, *ends.tolist()])
                        ),
                    )
                )

    def _encode_one(self, text: str) -> bytes:
        ids = packed_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) <= _MAX_CACHED_WORD_LENGTH:
            self._known[text] = ids
        return ids


def _is_batchable(word: str) -> bool:
    return (
        0 < len(word) <= _MAX_CACHED_WORD_LENGTH
        and word[0] in _GAPS
        and not word[-1].isspace()
    )


def _offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    return np.frombuffer(
        offsets, np.int64, len(values) + 1, 8 * values.offset
    ), np.frombuffer(data, np.uint8)


def _find_word_boundaries(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Find spaces and newlines that definitely follow non-whitespace, and periods and commas after ASCII letters."""

    def find_offsets(chars: str) -> np.ndarray:
        return start + np.flatnonzero(
            np.logical_or.reduce([data[start:end] == ord(char) for char in chars])
        )

    def look_behind(offsets: np.ndarray, distance: int) -> np.ndarray:
        return data[np.maximum(offsets - distance, 0)]

    space_offsets = find_offsets(_GAPS)
    punct_offsets = find_offsets(_STOPS)
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    maybe_multibyte_space = (look_behind(space_offsets, 2) == 0xC2) | np.isin(
        look_behind(space_offsets, 3), (0xE1, 0xE2, 0xE3)
    )
    maybe_whitespace = maybe_multibyte_space | (
        look_behind(space_offsets, 1) <= ord(" ")
    )
    return np.concatenate(
        [
            space_offsets[~maybe_whitespace],
            punct_offsets[
                np.isin(look_behind(punct_offsets, 1), list(ascii_letters.encode()))
            ],
        ]
    )
