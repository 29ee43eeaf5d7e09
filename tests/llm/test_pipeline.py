"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyrec.llm.corpus import SCHEMAS, materialize_with_cleanup
from tests.llm.samples import (
    documents,
    replace_words,
    keeps_clashing_columns,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.samples import make_df

FOOTER = "\n".join(text(f"footer{i}", 8) for i in range(3))
GOOD_DOCS = [(n, text(n, 60)) for n in range(40)]
# Deliberately corrupted text.
JUNK_DOCS = [(n, "!! ".join(generate_words(n, 60)).upper()) for n in range(40, 60)]
EDGE_CASE_DOCS = [
    (100, f"{text(100, 50)}\n{FOOTER}"),
    (101, f"{text(101, 50)}\n{FOOTER}"),
    (102, FOOTER),
    (103, " ".join(replace_words(generate_words(0, 60), [30]))),
    (104, None),
    (105, ""),
    *[(106, text(106, 60))] * 2,
    (None, text(107, 60)),
    (108, text(108, 20_000)),
]
SOURCES = {n: "ab"[n % 2] for n in range(107)}
ROWS = [
    (n, content, None, SOURCES.get(n), len(content) if content else None)
    for n, content in GOOD_DOCS + JUNK_DOCS + EDGE_CASE_DOCS
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(str(path / "documents.parquet"))
    make_df(
        spark, [(n, int(n < 40)) for n in range(60)], SCHEMAS["labels"]
    ).write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = with_clashing_columns(documents(spark, ROWS), "score", "removed_lines")
    stage_outputs = []
    input_schema = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_schema
        docs_df = materialize_with_cleanup(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
    accepted, line_deduped, near_deduped, mixed, chunks = stage_outputs
    assert all(map(keeps_clashing_columns, stage_outputs[:-1])) and {
        row["score"] for row in mixed
    } == {"score"}

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(accepted) == Counter(
        [*range(40), 100, 101, 102, 103, 106, 106, None, 108]
    )
    assert count_ids(line_deduped) == count_ids(accepted) - Counter([102])
    [trimmed_row] = (row for row in line_deduped if row["doc_id"] == 101)
    assert trimmed_row["text"] == text(101, 50) and trimmed_row["n_chars"] == len(
        trimmed_row["text"]
    )
    assert count_ids(near_deduped) == count_ids(line_deduped) - Counter([103, 106])
    assert count_ids(mixed).keys() == count_ids(near_deduped).keys() and set(
        count_ids(mixed).values()
    ) == {1, 2}
    assert count_ids(chunk for chunk in chunks if chunk["start"] == 0) == count_ids(
        mixed
    )
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(chunks)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_null_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    expected_counts = {
        "quality_classifier": 0,
        "line_dedup": 3,
        "near_dedup": 2,
        "source_mixing": 0,
        "packing": 3,
    }
    assert (
        stage(spark, documents(spark, [(None,), (None,), (1, "")]), folder).count()
        == expected_counts[name]
    )
    assert stage(spark, documents(spark, []), folder).isEmpty()
