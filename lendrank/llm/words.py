"""Tokenize batches of texts into flat token arrays and compute token and n-gram hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded tokens for a batch of texts. Text t has tokens `distinct[ids[offsets[t]:offsets[t + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Hashes are stable across batches."""
        return hash_strings(self.distinct)[self.ids]


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        running_total(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values, built by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        current_width += step
    return mix_bits(hashes)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `window_hashes` that do not cross a text boundary, and each text's offset into them."""
    ngram_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return window_hashes(hashes, width)[
        concat_ranges(offsets[:-1], ngram_counts)
    ], running_total(ngram_counts)


def running_total(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of integer values, with a leading zero."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer values per text."""
    return np.diff(running_total(values)[offsets])


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = running_total(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
