"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm import (
    decontamination,
    language,
    repetition,
    simhash,
    stages,
    substrings,
    surrogates,
    tokens,
    toxicity,
    warc,
)
from weirwatch.llm.tables import read_corpus_table
from weirwatch.sources.folders import create_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    texts_df = _read_documents(spark, data_dir).select("doc_id", "text")
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(texts_df, benchmark_df).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that predicts spam first."""
    docs = _read_documents(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    scored_df = toxicity.classify(
        docs, toxicity.train_chain(docs, labels_df, ["spam", "toxic"])
    )
    return scored_df.select(
        "doc_id", "is_toxic", "toxic_probability", "spam_probability"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, then look up every URL in the capture index and read its records back."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    archive = warc.WebArchive(create_scratch_folder(spark, "archive"))
    archive.write(pages_df)
    return archive.read(archive.index.find_urls(pages_df)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket, batch and slot of every sequence in every document."""
    return stages.pack_documents(spark, _read_documents(spark, data_dir), data_dir)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur in earlier documents.

    Returns each document's total and removed word counts and a digest of its remaining text.
    """
    deduplicated_df = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and tokens in each document."""
    return tokens.count_tokens(
        _read_documents(spark, data_dir), stages.load_piece_scores(spark)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = language.learn_profiles(docs.filter(~F.col("held_out")))
    predictions_df = language.identify_languages(docs, profiles)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    texts_df = _read_documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(
        texts_df, stages.get_surrogate_key(texts_df)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.repetition_coverage(_read_documents(spark, data_dir))
