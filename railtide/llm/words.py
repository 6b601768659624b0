"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np

from railtide.llm.arrays import (
    GOLDEN_GAMMA,
    find_true_runs,
    mix64,
    lengths_to_offsets,
    ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words as byte ranges of ``data``, with the number of words in each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_block_counts)
        byte_offsets = 8 * ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return mix64(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Split each text into maximal runs of word bytes; by default, split on ASCII whitespace."""
    return Words(
        data,
        *find_true_runs(~is_space(data) if word_mask is None else word_mask, offsets)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)
