"""Chunked tokenization with caching, so that each Python worker encodes a repeated word only once.

Token ids are packed into binary values as contiguous little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from railtide.llm.arrays import to_binary_array, to_bytes_and_offsets
from railtide.llm.batches import iter_slices
from railtide.llm.words import is_space, lower_ascii

Built = TypeVar("Built")

ID_TYPE = np.dtype("<u4")
CHUNK_SLICE_BYTES = 3 * 2**20
CACHE_BYTES = 8 * 2**20

_CALL_BYTES = 2**13
_PROBE_TEXT = "It's 12 o'clock,  café\n\n time.\nThen\tgo ! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON, checking on a probe text that it does not merge across ``split_chunks`` boundaries."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    probe = _PROBE_TEXT.join(
        ["", *map(str, tokenizer.get_added_tokens_decoder().values()), ""]
    )
    chunks = split_chunks(pa.array([probe]))[0].cast(pa.string()).to_pylist()
    probe_ids, *chunk_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (probe, *chunks)
    )
    if probe_ids != [token_id for ids in chunk_ids for token_id in ids]:
        raise ValueError(
            f"The tokenizer in {path} does not end its tokens where words end"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a ``Tokenizer`` from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cache_per_worker(
    spark: SparkSession, definition: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily creates one ``factory(definition)`` instance per Python worker.

    Workers reuse a broadcast value across tasks, so storing the instance there preserves it and its caches.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["built"]

    return get_or_create


def split_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at unambiguous word boundaries, returning the chunks and each text's first chunk index.

    A boundary is where ASCII whitespace follows a visible character, or a comma or full stop follows an ASCII letter.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > 0x20) & is_space(data[1:])
    # In UTF-8, non-ASCII whitespace is two bytes starting with 0xC2 or three bytes starting with 0xE1 to 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    follows_letter = lower_ascii(data[:-1]) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= follows_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Encodes texts with ``encode_chunks``, caching the token ids for up to ``size`` bytes of chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], pa.BinaryArray],
        size: int = CACHE_BYTES,
    ):
        self.encode_chunks = encode_chunks
        self.size = size
        self.chunks = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null text is treated as empty."""
        chunks, first_chunk_indices = split_chunks(texts)
        n_cached = len(self.chunks)
        lookup = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        misses = (
            arr.to_numpy(zero_copy_only=False)
            for arr in iter_slices(lookup.dictionary[n_cached:], _CALL_BYTES)
        )
        new_ids = [
            self.encode_chunks([chunk.decode(errors="replace") for chunk in batch])
            for batch in misses
        ]
        self.chunks, self.ids = lookup.dictionary, pa.concat_arrays(
            [self.ids, *new_ids]
        )
        data, offsets = to_bytes_and_offsets(self.ids.take(lookup.indices[n_cached:]))
        while self.chunks.nbytes > self.size:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            n_retained = len(self.chunks) * 3 // 4
            self.chunks, self.ids = self.chunks[:n_retained], self.ids[:n_retained]
        return data.view(ID_TYPE), offsets[first_chunk_indices] // ID_TYPE.itemsize
