"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.llm import mixing
from tallyrec.llm.corpus import read_corpus_table
from tallyrec.llm.line_dedup import remove_repeated_lines
from tallyrec.llm.near_dedup import near_duplicates
from tallyrec.llm.neighbours import VectorIndex
from tallyrec.llm.packing import Packer
from tallyrec.llm.quality import QualityClassifier
from tallyrec.llm.substring_dedup import remove_repeated_passages
from tallyrec.llm.tokens import Vocabulary, count_tokens, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = 5, 2, 1


def _is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``docs`` using the quality labels in ``data_dir``, excluding the holdout split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return QualityClassifier.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def standard_mixture(docs: DataFrame) -> DataFrame:
    """Compute copy counts that resample ``docs`` by source weight to 150% of its words, at most two per document."""
    units = mixing.build_sampling_units(docs)
    targets = mixing.source_targets(
        units, mixing.cyclic_weights(units, SOURCE_WEIGHTS), scale=1.5, max_copies=2
    )
    return mixing.sample_copy_counts(units, targets)


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each chunk with its token ids and their checksum."""
    chunks = Packer().pack(docs, Vocabulary(tokenizer_path(TOKENIZER)), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("source_ids", F.array_distinct("passages.source_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 2,048-token context limit."""
    counted = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary(tokenizer_path(TOKENIZER)),
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return standard_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and report the removed line numbers."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    return mixing.mixture_rows(
        standard_mixture(read_corpus_table(spark, data_dir, "documents"))
    )
