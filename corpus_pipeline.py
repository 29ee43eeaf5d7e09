"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages but the last preserve the
``documents`` schema. See each operator for its handling of edge cases. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.llm.corpus import read_corpus_table, materialize_with_cleanup, unpack_row
from tallyrec.llm.line_dedup import remove_repeated_lines
from tallyrec.llm.mixing import replicate_documents
from tallyrec.llm.near_dedup import drop_near_duplicates
from tallyrec.llm.queries import quality_classifier, standard_mixture, standard_pieces
from tallyrec.llm.words import WORD_PATTERN


def _select_texts(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the original columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Drops null and empty texts."""
    return (
        quality_classifier(docs, sf_dir)
        .score(_select_texts(docs))
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence. Drops documents that this leaves with no words."""
    cleaned = remove_repeated_lines(_select_texts(docs))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return unpack_row(filtered, {"text": F.col("text"), "n_chars": n_chars})


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the earliest document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times."""
    return replicate_documents(docs, standard_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every copy of each document into training sequences, and return the segments with their token ids."""
    return standard_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
