"""Tests for the built-in corpus queries on the sample tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyrec.llm import queries, queries_sql
from tallyrec.llm.__main__ import main
from tallyrec.llm.tokens import tokenizer_path
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql


@pytest.mark.parametrize("name", ["near_duplicate_groups", "repeated_lines"])
def test_query_matches_sql(spark, larger_data_dir, name):
    result_df = getattr(queries, name)(spark, larger_data_dir)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), larger_data_dir)


def test_quality_classifier_is_accurate_on_holdout_split(spark, larger_data_dir):
    scores = queries.quality_scores(spark, larger_data_dir)
    assert (
        scores.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    scores = scores.toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        run_sql("FROM labels", larger_data_dir).df()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_later_duplicates_of_long_documents_are_emptied(spark, larger_data_dir):
    sql = r"""SELECT doc_id FROM documents WHERE len(regexp_extract_all(text, '\S+')) >= 50
              QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id) > 1"""
    duplicate_ids = {doc_id for (doc_id,) in run_sql(sql, larger_data_dir).fetchall()}
    cleaned = queries.repeated_passages(spark, larger_data_dir).toPandas()
    assert (
        duplicate_ids
        and duplicate_ids <= set(cleaned[cleaned.text == ""].doc_id)
        and (cleaned.removed_words > 0).mean() < 0.25
    )


def test_token_counts_and_checksums_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    texts = dict(run_sql("SELECT doc_id, text FROM documents", data_dir).fetchall())
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 2048)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)

    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece["length"] for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        token_ids = np.array([*ids_by_doc[doc_id], 2], "<u4")
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        ) and offset + length <= 4096


def test_nearest_neighbours_have_high_recall(spark, larger_data_dir):
    ids, vectors = map(
        np.array,
        zip(
            *run_sql(
                "SELECT vec_id, embedding FROM embeddings", larger_data_dir
            ).fetchall()
        ),
    )
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    expected = {
        (ids[row], ids[neighbour])
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour in np.argsort(-similarities[row])[:20]
    }
    actual = set(
        map(
            tuple,
            queries.nearest_neighbours(spark, larger_data_dir)
            .select("query_id", "vec_id")
            .collect(),
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_source_mixture_upsamples_corpus_by_50_percent(spark, larger_data_dir):
    mixture = queries.source_mixture(spark, larger_data_dir).toPandas()
    assert (
        mixture.columns[:5].tolist()
        == ["doc_id", "size", "source_size", "target", "taken"]
        and len(mixture) == 1000
    )
    assert mixture.taken.sum() == pytest.approx(1.5 * mixture["size"].sum(), rel=0.01)


def test_cli_writes_output_under_query_name(spark, data_dir, tmp_path):
    main(["token_counts", data_dir, str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "token_counts")).count() == 200
