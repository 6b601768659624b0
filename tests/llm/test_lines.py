import random
from collections import defaultdict

import pytest

from railtide.llm.lines import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FOOTER = "All rights are reserved by the Société des Trains"


def reference_line_dedup(
    rows: list[tuple], min_chars: int, min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(("min_chars", "min_documents"), [(40, 5), (0, 2)])
def test_line_dedup_matches_brute_force(spark, min_chars, min_documents):
    rng = random.Random(1)
    common_lines = [
        FOOTER,
        f"\t {FOOTER.lower()}\r",
        FOOTER.upper(),
        f" {FOOTER}",
        "é" * 39,
        "🚄" * 40,
        "",
    ]
    rare_lines = [generate_text(rng, 12) for _ in range(60)]
    texts = [
        "\n".join(
            rng.choice(rng.choice([common_lines, rare_lines]))
            for _ in range(rng.randrange(1, 12))
        )
        for _ in range(80)
    ]
    long_text = "\n".join(
        FOOTER if i in (0, 63, 64, 700, 4999) else f"line {i}" for i in range(5000)
    )
    rows = list(enumerate([long_text, *texts, *EDGE_CASE_TEXTS], -5))
    rows += [
        rows[3],
        rows[3],
        (rows[4][0], texts[9]),
        (None, FOOTER),
        *[(900, "only one id has this line" * 2)] * 6,
    ]

    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "row",
        "lines",
        "keep",
        "position",
        "text_hash",
        "N_LINES",
    )
    result_df = drop_repeated_lines(docs_df, min_chars, min_documents)
    assert result_df.columns == [
        name for name in docs_df.columns if name != "N_LINES"
    ] + ["n_lines", "n_dropped"]
    assert sort_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == sort_rows(reference_line_dedup(rows, min_chars, min_documents))


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    text = "\n".join(FOOTER if i in (1, 200) else "" for i in range(1000))
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(spark, [(1, text), (2, FOOTER), (3, "untouched")]),
        min_documents=2,
    )
    assert bitmaps_df.select("doc_id", "n_dropped", "keep").collect() == [
        (1, 2, [(0, ~(1 << 1)), (3, ~(1 << 8))])
    ]


def test_plan_range_partitions_hashes_and_has_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        drop_repeated_lines(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "rangepartitioning(high" in plan and "hashpartitioning(high" not in plan
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
