"""Queries that run each operator with its production parameters on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from rainfare.llm import (
    chat,
    divergence,
    language,
    licenses,
    neighbours,
    repeats,
    simhash,
    stages,
    toxicity,
)
from rainfare.llm.columns import in_fold, text_or_empty
from rainfare.session import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language references fitted on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return divergence.evaluate_quality(
        docs.select("doc_id", "text"), divergence.fit_references(docs)
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a classifier trained with one third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of each document's tokens in training sequences of 512 to 4,096 tokens."""
    return stages.pack_sequences(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50 bytes or more, returning per-document removal counts and a hash of the remainder."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose `vec_id` is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count language switches, using a model trained with one fifth held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    n_switches = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with its loss mask."""
    return chat.expand_examples(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the training mix and whether it was sampled."""
    enriched = stages.with_topic_and_word_count(
        read_table(spark, data_dir, "documents")
    )
    return stages.calibrate_mix(
        materialize(enriched.select("doc_id", "source", "lang", "topic", "n_words"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))
