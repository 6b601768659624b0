import json
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtide.llm import bpe
from railtide.llm.chunks import read_definition, resolve_tokenizer_path
from railtide.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    token_ids,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,'sA9éΣ́🚄",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    codec = bpe.BytePairCodec(read_definition(path))
    codec.chunks.size = 2000
    return codec


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_round_trip_matches_reference_tokenizer(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    result = codec.round_trip(pa.array(texts))
    assert list(map(token_ids, result["ids"].to_pylist())) == expected
    assert result["decoded"].to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference_tokenizer(
    codec, library
):
    ids = [127, 70_000, 200, 5, 2**32 - 1, 172]
    decoded = codec.decode(pa.array([None, struct.pack("<6I", *ids)]))["decoded"]
    assert decoded.to_pylist() == ["", library.decode(ids, skip_special_tokens=False)]


def test_encodes_and_decodes_edge_case_rows(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 20_000, "A long, long text. " * 20_000]),
        (1, ""),
        (None, "no id"),
    ]
    result_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(make_documents_df(spark, rows), "ids", "Decoded"),
            path,
        ),
        path,
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, token_ids(row.ids), row.n_tokens, row.decoded)
        for row in result_df.collect()
    ) == sort_rows(
        (doc_id, ids, len(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_query_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(token_round_trip(spark, small_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("part", "option"),
    [("pre_tokenizer", "add_prefix_space"), ("model", "ignore_merges")],
)
def test_rejects_unsupported_tokenizer_options(spark, tmp_path, part, option):
    definition = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition[part][option] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "other.json"))
