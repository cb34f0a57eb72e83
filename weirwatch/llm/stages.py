"""Pipeline stages that turn raw documents into training batches.

Each stage takes ``(spark, docs, data_dir)`` and processes all of ``docs``. All but the last return
exactly the columns of the documents table. Empty input produces empty output.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm import (
    decontamination,
    language,
    packing,
    simhash,
    surrogates,
    tokens,
)
from weirwatch.llm.execution import sift
from weirwatch.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from weirwatch.sources.folders import materialize

# Spark config keys for the surrogate secret and the SentencePiece model used to count tokens.
SURROGATE_KEY_CONF = "spark.weirwatch.llm.surrogates.secret"
TOKENIZER_MODEL_CONF = "spark.weirwatch.llm.tokenizerModel"
DEFAULT_TOKENIZER_FILE = "piece_bpe_32k.model"

# Prose in a learned language scores 0.4 or more, random letters about 0.2 and other scripts 0.
MIN_LANGUAGE_SCORE = 0.3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on the documents table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from rows with a ``lang``.

    Null texts and texts without letters are dropped. A null ``lang`` is filled with the prediction.
    If no document has a language label, there are no profiles and every text with a letter is kept.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    scored = language.identify_languages(docs.select(*DOCUMENT_COLUMNS), profiles)
    filtered = scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts form one group. Identical rows are deduplicated. Rows with a null id cannot
    be identified and are always kept. Only texts that are candidates for removal are shuffled.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_flags = groups.groupBy("doc_id").agg(
        is_canonical, (F.count("*") > 1).alias("repeats")
    )
    duplicate_ids = materialize(
        id_flags.filter(~F.col("leads") | F.col("repeats")), "surplus"
    )
    candidates, unaffected = sift(
        docs.select(*DOCUMENT_COLUMNS), duplicate_ids, "doc_id"
    )
    deduplicated = candidates.join(
        duplicate_ids.filter(~F.col("leads")), "doc_id", "left_anti"
    ).distinct()
    return deduplicated.unionByName(unaffected)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark
    )
    return flagged.filter(~F.col("is_contaminated")).select(*DOCUMENT_COLUMNS)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and recomputing ``n_chars`` for changed ones."""
    pseudonymized = surrogates.replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), get_surrogate_key(docs)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Count tokens and pack all documents into batches. See :func:`packing.pack_batches`."""
    return packing.pack_batches(tokens.count_tokens(docs, load_piece_scores(spark)))


def get_surrogate_key(docs: DataFrame) -> str:
    """Return the configured surrogate key, or derive one from the corpus if none is set.

    A configured key keeps surrogates consistent across corpora.
    """
    return docs.sparkSession.conf.get(
        SURROGATE_KEY_CONF, None
    ) or surrogates.derive_corpus_key(docs)


def load_piece_scores(spark: SparkSession) -> dict[str, float]:
    """Load piece scores from the configured model, or the default model in ``$TOKENIZER_DIR``."""
    model_file = spark.conf.get(TOKENIZER_MODEL_CONF, None)
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not model_file and not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_MODEL_CONF} to a SentencePiece model, or set TOKENIZER_DIR"
        )
    return tokens.read_piece_scores(
        model_file or os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE)
    )
