"""Tests for line window deduplication, using handwritten cases and a pure Python reference."""

import random

import pytest

from tallyrec.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, keeps_clashing_columns, with_clashing_columns


def reference_line_dedup(rows, width):
    seen = set()
    for doc_id, content in sorted(rows):
        lines, removed = content.split("\n"), set()
        non_blank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines) - width + 1):
            indices, window = zip(*non_blank_lines[start : start + width])
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("width", "sieve_bits"), [(1, 2**24), (3, 256), (3, 1)])
def test_random_lines_match_reference_for_any_prefilter_saturation(
    spark, monkeypatch, width, sieve_bits
):
    monkeypatch.setattr("tallyrec.llm.corpus._SIEVE_BITS", sieve_bits)
    rng = random.Random(0)
    lines = ["a", " a\r", "A", "b", "c", "d", "e e", "é", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for doc_id in rng.sample(range(999), 90)
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows).repartition(3), width)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(rows, width),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "a\nb\nc\nd"),
        (3, "a\nb\nc\nd"),
        (5, "a\nb"),
        (6, long_text),
    ]
    rows += [(4, "x\na\nb\n\nc\nd\n\ny")] * 2 + [(7, f"{long_text}\nend")]
    deduped_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows), "removed_lines")
    )
    assert keeps_clashing_columns(deduped_df.collect())
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(None, ""), *rows[1:7], *[(4, "x\n\ny")] * 2, (7, "end")],
    )
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
