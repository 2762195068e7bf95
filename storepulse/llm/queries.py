"""Queries that run the operators on a folder of corpus tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from storepulse.llm import (
    chat,
    credentials,
    decontamination,
    embeddings,
    language,
    minhash,
    packing,
    quality,
    toxicity,
    urls,
)
from storepulse.llm.tables import read, read_and_repartition
from storepulse.llm.tokens import Encoder
from storepulse.llm.training import held_out
from storepulse.operators.keyed import join_aggregated

TOKENIZER_FILE = "byte_bpe_50k.json"
# Detectors whose matches are reported regardless of verdict, in tie-breaking order.
BASE_KINDS = ("assign", "access", "hex")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, repartitioning if needed to use all cores."""
    return read_and_repartition(spark, folder, "documents", "doc_id")


def load_encoder(tokenizer_folder: str | None = None) -> Encoder:
    """Load the production tokenizer. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Encoder.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    return toxicity.train(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~held_out()),
    )


def find_credential_candidates(documents_df: DataFrame) -> DataFrame:
    """Scan for candidate credentials, treating each source as an owner and each document as a repository."""
    return credentials.scan(documents_df, owner=col("source"), repository=col("doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans. ``held_out`` flags rows excluded from training."""
    scores_df = toxicity.score(
        read_corpus(spark, folder), train_toxicity_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "toxic_words",
        "spans",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the closest match."""
    matches_df = decontamination.find_matches(
        read_corpus(spark, folder), read(spark, folder, "benchmark")
    )
    return decontamination.summarize_contamination(
        read(spark, folder, "documents"), matches_df
    )


def sequence_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing the corpus into 2,048-token sequences."""
    return packing.pack(read_corpus(spark, folder), load_encoder(), with_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    classifier = quality.train(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~held_out()),
    )
    scores_df = quality.score(
        read_corpus(spark, folder), classifier, host=col("source"), path=col("lang")
    )
    return scores_df.withColumn("held_out", held_out())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return minhash.find_duplicate_clusters(read_corpus(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document. ``held_out`` flags rows excluded from training."""
    model = language.train(read(spark, folder, "documents").filter(~held_out()))
    languages_df = language.identify(read_corpus(spark, folder), model)
    return languages_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component, and whether to keep it."""
    return embeddings.find_duplicate_components(read(spark, folder, "embeddings"))


def conversation_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as training text, with its segments, their loss flags and a turn order validation result."""
    return chat.build_transcripts(read(spark, folder, "conversations"))


def capture_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to keep each row of ``captures``, based on ``url_lists`` as of its fetch time."""
    return urls.evaluate_captures(
        read(spark, folder, "captures"),
        urls.build_validity_intervals(read(spark, folder, "url_lists")),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base detector matches and potentially live credentials.

    ``spans`` lists both as ``kind:start:end``, sorted by start. Live credentials have the kind ``live``
    and cover only the secret. ``base_sha256`` is the digest of that list excluding the ``live`` spans.
    """
    findings_df = find_credential_candidates(read_corpus(spark, folder))
    matches_df = findings_df.filter(col("kind").isin(*BASE_KINDS)).select(
        "key", "kind", "start", "end", "verdict"
    )
    live_df = findings_df.filter(col("verdict").isin(*credentials.REDACTED_STATUSES))
    spans_df = matches_df.union(
        live_df.select("key", lit("live"), "secret_start", "end", "verdict").distinct()
    )
    kinds = [*BASE_KINDS, "live"]

    def format_spans(condition: Column) -> Column:
        kind_order = array_position(lit(kinds), col("kind"))
        span = struct(
            "start",
            kind_order,
            "end",
            concat_ws(":", "kind", "start", "end").alias("text"),
        )
        return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")

    count_conditions = {f"n_{kind}": col("kind") == kind for kind in kinds} | {
        "n_example": col("verdict") == "example"
    }
    summary_df = spans_df.groupBy("key").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        format_spans(col("kind") != "live").alias("base"),
        format_spans(lit(True)).alias("spans"),
    )
    result_df = join_aggregated(
        read(spark, folder, "documents").select(credentials.row_key()),
        summary_df,
        "key",
        "left",
    )
    return result_df.fillna(
        {**dict.fromkeys(count_conditions, 0), "base": "", "spans": ""}
    ).selectExpr(
        "key.doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "sha2(base, 256) AS base_sha256",
        "spans",
        "n_live",
        "n_example",
    )
