"""Arrow and NumPy helpers for processing text on executors in batches of a few megabytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_SLICE_BYTES = 4 * 1024 * 1024


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so working memory scales with the longest text, not the batch size."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // _MAX_SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def as_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def combine_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining each prefix hash with the hash of the final word."""
    # Uses the increment and finalizer of the SplitMix64 generator.
    mixed = prefix_hashes.view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hashes.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


class TokenizedTexts:
    """Texts split on ASCII whitespace into a flat, dictionary-encoded token array. Null texts have no tokens.

    `codes` holds indices into `vocabulary`; the tokens of text i are `codes[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten().cast(pa.binary())
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.vocabulary: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = np.concatenate([[0], np.cumsum(is_nonempty)])[
            token_lists.offsets.to_numpy()
        ]

    def hashes(self) -> np.ndarray:
        """Return the hash of every token, in the same order as `codes`."""
        return hash_words(self.vocabulary)[self.codes]
