"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

The library is used only for normalisation and pre-tokenization, as configured in the file. Merging
and decoding are implemented here. Rows are processed independently with no shuffle, so duplicate rows
and null ids need no special handling. Other columns pass through unless an output column has the same name.
"""

import json
import re
import struct
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railtide.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from railtide.llm.batches import Columns, add_columns
from railtide.llm.chunks import (
    CHUNK_SLICE_BYTES,
    ID_TYPE,
    ChunkCache,
    load_tokenizer,
    cache_per_worker,
    read_definition,
)

_NO_SYMBOL = -1
_UNSUPPORTED_MODEL = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` (little-endian 32-bit integers) and ``n_tokens``.

    Null text is treated as empty. Special tokens are not added, but are recognised if present in the text.
    """
    return _apply_codec(
        docs, tokenizer_path, BytePairCodec.encode, "ids binary, n_tokens long", "text"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids give an empty string, and unknown ids are skipped."""
    return _apply_codec(
        encoded_df, tokenizer_path, BytePairCodec.decode, "decoded string", "ids"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    return _apply_codec(
        docs,
        tokenizer_path,
        BytePairCodec.round_trip,
        "ids binary, n_tokens long, decoded string",
        "text",
    )


def _apply_codec(
    df: DataFrame, tokenizer_path: str, method: Callable, schema: str, input_col: str
) -> DataFrame:
    definition = read_definition(tokenizer_path)
    _check_supported(json.loads(definition))
    get_codec = cache_per_worker(df.sparkSession, definition, BytePairCodec)
    return add_columns(
        df, lambda: partial(method, get_codec()), schema, input_col, CHUNK_SLICE_BYTES
    )


class BytePairCodec:
    """A BPE encoder and decoder, instantiated once per Python worker."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocabulary = vocabulary = config["model"]["vocab"]
        self.word_end = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.chunks = ChunkCache(
            lambda chunks: pa.array(list(map(self._chunk_ids, chunks)), pa.binary())
        )

        self.is_byte_level = config["decoder"] is not None
        token_to_bytes = _make_byte_decoder() if self.is_byte_level else str.encode
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in (vocabulary | self.added).items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> Columns:
        ids, offsets = self.chunks.encode(texts)
        return {
            "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize),
            "n_tokens": np.diff(offsets),
        }

    def decode(self, packed_ids: pa.Array) -> Columns:
        """Concatenate the token strings, separated by spaces if the tokenizer has no decoder."""
        data, offsets = to_bytes_and_offsets(packed_ids)
        tokens = self.spellings.take(
            np.minimum(data.view(ID_TYPE), len(self.spellings) - 1)
        )
        offsets = offsets // ID_TYPE.itemsize
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), np.diff(offsets)),
            b"" if self.is_byte_level else b" ",
        )
        if self.is_byte_level:
            return {
                "decoded": pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()]
                )
            }
        return {"decoded": joined.view(pa.string())}

    def round_trip(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols by rank, leftmost first, in O(n log n).

        The symbols form a doubly linked list, and a priority queue holds the candidate merges.
        Deletion is lazy: an entry invalidated by another merge is skipped when popped.
        """
        get_rank, merges = self.ranks.get, self.merges
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        # One trailing sentinel covers both the index after the last symbol and index -1.
        symbols = [*symbols, _NO_SYMBOL]
        predecessors = list(range(-1, len(symbols)))
        successors = list(range(1, len(symbols) + 1))
        while heap:
            rank, left = heappop(heap)
            left_id, right_id, merged_id = merges[rank]
            right = successors[left]
            if symbols[left] != left_id or symbols[right] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, _NO_SYMBOL
            prev_idx = predecessors[left]
            next_idx = successors[right]
            successors[left], predecessors[next_idx] = next_idx, left
            if (rank := get_rank((symbols[prev_idx], merged_id))) is not None:
                heappush(heap, (rank, prev_idx))
            if (rank := get_rank((merged_id, symbols[next_idx]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _chunk_ids(self, chunk: str) -> bytes:
        ids = []
        for part in self.added_pattern.split(chunk):
            if part in self.added:
                ids.append(self.added[part])
                continue
            for word, _ in self.split(self.normalize(part)):
                symbols = map(
                    self.vocabulary.get, [*word[:-1], word[-1] + self.word_end]
                )
                ids += self.merge([symbol for symbol in symbols if symbol is not None])
        return struct.pack(f"<{len(ids)}I", *ids)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or not config["pre_tokenizer"]
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(
            "Only BPE with a pre-tokenizer, and with a byte-level decoder or none, is supported"
        )
    options = [name for name in _UNSUPPORTED_MODEL if model.get(name)]
    options += [
        name
        for name in _UNSUPPORTED_TOKEN
        if any(token[name] for token in config["added_tokens"])
    ]
    if options:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(options)}")


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Invert the byte-level alphabet, which maps visible Latin-1 to itself and other bytes to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )
