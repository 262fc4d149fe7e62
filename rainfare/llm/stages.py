"""Corpus pipeline stages: each takes documents, and all but the last return the documents for the next stage.

Documents have `doc_id`, `text`, `lang`, `source` and `n_chars`. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size, struct

from rainfare.llm import divergence, mixing, packing, repeats, simhash
from rainfare.llm.columns import let, split_words, text_or_empty, with_struct_fields
from rainfare.llm.tokens import tokenize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SEQUENCE_COSTS = packing.transformer_costs((512, 1024, 2048, 4096))

# The mix samples half of all words. The exponents downweight large sources, languages and topics relative to small ones.
TOKEN_SHARE = 0.5
MIX_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}
NUM_TOPICS = 8


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Keep documents that pass the quality rules, using references fitted on all of `docs`. Drops null and empty texts."""
    return (
        divergence.evaluate_quality(docs, divergence.fit_references(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per SimHash group (4-word shingles, within 4 bits). Empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_duplicate_passages(docs: DataFrame) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur under a smaller id, and drop documents left empty."""
    deduplicated = repeats.remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), min_bytes=50
    ).filter(col("kept_text") != "")
    updated = deduplicated.withColumns(
        {"text": col("kept_text"), "n_chars": length("kept_text").cast("long")}
    )
    return updated.select(*DOCUMENT_COLUMNS)


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Sample the training mix. A null source or language is its own category; texts without words are dropped."""
    return (
        calibrate_mix(with_topic_and_word_count(docs))
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Return the positions of each document's tokens in the training sequences. Null and empty texts have no tokens."""
    return packing.plan_sequence_layout(packing.measure(tokenize(docs)), SEQUENCE_COSTS)


def with_topic_and_word_count(docs: DataFrame) -> DataFrame:
    """Add `topic` and `n_words` (a proxy for token count), used with source and language to balance the mix."""
    features = let(
        split_words(text_or_empty()),
        lambda words: struct(
            mixing.keyword_topic(words, NUM_TOPICS).alias("topic"),
            size(words).cast("long").alias("n_words"),
        ),
    )
    return with_struct_fields(docs, features)


def calibrate_mix(enriched_docs: DataFrame) -> DataFrame:
    marginals = [
        mixing.Marginal(col(name), exponent=exponent)
        for name, exponent in MIX_EXPONENTS.items()
    ]
    return mixing.sample_mixture(enriched_docs, marginals, col("n_words"), TOKEN_SHARE)
