"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on words and word stems. Labelled data often mention a group mainly in abusive
text, so a plain classifier learns that the mention itself is toxic. To counter this, each labelled sentence with an
identity term is paired with copies in which the term is swapped, and the squared logit difference is added to the loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    split,
    when,
    xxhash64,
)

from rainfare.llm.batches import (
    Batches,
    decode_texts,
    split_batches,
    build_struct_list_array,
)
from rainfare.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from rainfare.llm.letters import WordBatch, iter_word_batches
from rainfare.operators.joins import broadcast_if_small
from rainfare.operators.latest import earliest_by
from rainfare.session import materialize, materialize_with_metrics

_STEM_LENGTH = 5
_SIGNATURE_WORDS = 5
_TYPICAL_WORD_COUNT = 200
_READ_BATCH_BYTES = 2**19
_SENTENCE_BATCH_SIZE = 200
_SENTENCE_PATTERN = r"[^.!?\n]{1,500}"
_FEATURE_TYPE = "struct<feature:long, value:float, repeated:boolean>"
_FEATURES_SCHEMA = (
    f"doc_id long, toxic int, signature long, features array<{_FEATURE_TYPE}>"
)


class _SparseFeatureMatrix(NamedTuple):
    """A text-by-feature matrix in coordinate (COO) format, with the scaled value and raw count of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training uses at most `sample_per_label` documents per label and `max_sentences` identity sentences.

    Feature selection keeps the top `max_features` toxicity indicators whose G-test statistic reaches
    `min_significance`. Both presence and repetition within a text are tested, since non-toxic texts use some abusive
    words in passing. Identity terms are always included, so that the penalty applies to all of them.
    """

    sample_per_label: int = 5000
    max_sentences: int = 5000
    max_features: int = 1000
    min_significance: float = 16.0
    ridge: float = 0.02
    counterfactual_penalty: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS

    @property
    def mentions(self) -> list[str]:
        """The identity terms, excluding each group's neutral word, whose zero weight shrinks the others towards zero."""
        return [term for group in self.identity_terms for term in group[1:]]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: `weights` for the sorted feature hashes in `vocabulary`, and the intercept `bias`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        rows, columns, values, _ = _vectorize(texts, self.vocabulary)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on the `text` of `docs` whose `doc_id` has a `toxic` label of 0 or 1; no other columns are read.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. Near-duplicates count once, and
    both classes have equal total weight. If either class is missing, the model is intercept-only and gives every text
    the same score.
    """
    labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    negatives, positives = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.sample_per_label)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        broadcast_if_small(negatives.union(positives)), "doc_id"
    )
    sample = materialize(
        earliest_by(sample, ["doc_id"], ["text"]).withColumn(
            "doc_id", col("doc_id").cast("long")
        )
    )

    examples = earliest_by(
        sample.mapInArrow(_extract_features, _FEATURES_SCHEMA),
        ["toxic", "signature"],
        ["doc_id"],
    )
    examples, counts = materialize_with_metrics(
        examples, rows=F.count("*"), toxic=count_if(col("toxic") == 1)
    )
    if counts["toxic"] in (0, counts["rows"]):
        odds = (counts["toxic"] + 1) / (counts["rows"] - counts["toxic"] + 1)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(odds)))

    vocabulary = np.union1d(
        _select_features(examples, counts, settings),
        _hash_features(WordBatch(settings.mentions))[1],
    )
    design_matrix, is_toxic = _build_design_matrix(examples, vocabulary)
    penalty_matrix = _build_counterfactual_penalty(
        _sample_identity_sentences(sample, settings), vocabulary, settings
    )
    weights = _fit_logistic_regression(
        design_matrix,
        is_toxic,
        settings.counterfactual_penalty * len(design_matrix) * penalty_matrix,
        settings.ridge,
    )
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Score each row's full `text`, returning `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

    Runs in a single pass with no shuffle. Null and empty texts score the same as any text with no known words.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _READ_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(decode_texts(batch))}
            )

    scored = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word, and of the stem of every word longer than `_STEM_LENGTH`."""
    long_word_indices = np.flatnonzero(words.ends - words.starts > _STEM_LENGTH)
    hashes = np.concatenate(
        [words.whole(), words.prefixes(_STEM_LENGTH)[long_word_indices]]
    )
    return np.concatenate(
        [np.arange(len(words.starts)), long_word_indices]
    ), hashes.view(np.int64)


def _vectorize(texts: Sequence[str], vocabulary: np.ndarray) -> _SparseFeatureMatrix:
    """Build the sparse document-term matrix of `texts` over `vocabulary`.

    Counts are log-scaled, and discounted in long texts, where a rare word is more likely to occur by chance.
    """
    low_bits_filter = np.bincount(vocabulary & 0xFFFF, minlength=0x10000).astype(bool)
    matches, n_words = [], np.zeros(len(texts))
    for words, text_indices, _ in iter_word_batches(texts):
        n_words += np.bincount(text_indices, minlength=len(texts))
        word_indices, hashes = _hash_features(words)
        is_candidate = low_bits_filter[hashes & 0xFFFF]
        rows = text_indices[word_indices[is_candidate]]
        hashes = hashes[is_candidate]
        columns = np.searchsorted(vocabulary[:-1], hashes)
        matches.append(
            (rows * len(vocabulary) + columns)[vocabulary[columns] == hashes]
        )
    flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    length_discount = np.sqrt(
        _TYPICAL_WORD_COUNT / np.maximum(n_words, _TYPICAL_WORD_COUNT)
    )
    return _SparseFeatureMatrix(
        rows, columns, np.log1p(counts * length_discount[rows]), counts
    )


def _extract_features(batches: Batches) -> Batches:
    """Extract each text's features and MinHash `signature` (minimum shingle hash), which near-duplicates usually share."""
    for batch in split_batches(batches, _READ_BATCH_BYTES):
        texts = decode_texts(batch)
        feature_hashes = []
        signatures = np.full(len(batch), np.iinfo(np.int64).max)
        for words, text_indices, _ in iter_word_batches(texts):
            feature_hashes.append(_hash_features(words)[1])
            last_word_indices = np.cumsum(words.counts)[words.text_of] - 1
            shingle_ends = words.ends[
                np.minimum(
                    np.arange(len(last_word_indices)) + _SIGNATURE_WORDS - 1,
                    last_word_indices,
                )
            ]
            np.minimum.at(
                signatures,
                text_indices,
                words.hashes(words.starts, shingle_ends).view(np.int64),
            )
        vocabulary = np.unique(np.concatenate(feature_hashes))
        rows, columns, values, counts = _vectorize(texts, vocabulary)
        sizes = np.bincount(rows, minlength=len(batch))
        features = build_struct_list_array(
            sizes,
            feature=vocabulary[columns],
            value=values.astype("f4"),
            repeated=counts > 1,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "toxic": batch["toxic"],
                "signature": signatures,
                "features": features,
            }
        )


def _select_features(
    examples: DataFrame, counts: dict, settings: TrainingSettings
) -> np.ndarray:
    def log_likelihood(n_toxic: Column, n_rows: Column) -> Column:
        terms = [
            when(count > 0, count * log(count / n_rows)).otherwise(0.0)
            for count in (n_toxic, n_rows - n_toxic)
        ]
        return terms[0] + terms[1]

    def g_test(condition: Column) -> Column:
        """Compute a feature's G statistic as an aggregate; null unless examples matching `condition` are more often toxic."""
        n_toxic = count_if(condition & (col("toxic") == 1))
        n_rows = count_if(condition)
        total_toxic = lit(counts["toxic"])
        total_rows = lit(counts["rows"])
        split_log_likelihood = log_likelihood(n_toxic, n_rows) + log_likelihood(
            total_toxic - n_toxic, total_rows - n_rows
        )
        return when(
            n_toxic * total_rows > n_rows * total_toxic,
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_rows)),
        )

    top_features = (
        examples.select("toxic", inline("features"))
        .groupBy("feature")
        .agg(greatest(g_test(lit(True)), g_test(col("repeated"))).alias("significance"))
        .filter(col("significance") >= settings.min_significance)
        .orderBy(desc("significance"), "feature")
        .limit(settings.max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense design matrix over `vocabulary`, with a trailing intercept column, and the labels."""
    selected_features = F.filter(
        "features", lambda entry: entry["feature"].isin(vocabulary.tolist())
    ).alias("features")
    table = (
        examples.select("doc_id", "toxic", selected_features)
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["features"].combine_chunks()
    hashes, values = (
        features.flatten().field(name).to_numpy() for name in ("feature", "value")
    )
    design_matrix = np.zeros((len(table), len(vocabulary) + 1), np.float32)
    design_matrix[
        features.value_parent_indices().to_numpy(), np.searchsorted(vocabulary, hashes)
    ] = values
    design_matrix[:, -1] = 1
    return design_matrix, table["toxic"].to_numpy()


def _sample_identity_sentences(
    sample: DataFrame, settings: TrainingSettings
) -> list[str]:
    terms = lit(settings.mentions).cast("array<string>")
    sentences = sample.select(
        explode(regexp_extract_all(lower("text"), lit(_SENTENCE_PATTERN), 0)).alias(
            "sentence"
        )
    )
    identity_sentences = sentences.filter(
        arrays_overlap(split("sentence", r"\P{L}+"), terms)
    ).distinct()
    return [
        row.sentence
        for row in identity_sentences.orderBy(xxhash64("sentence"))
        .limit(settings.max_sentences)
        .collect()
    ]


def _build_counterfactual_penalty(
    sentences: Sequence[str], vocabulary: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Build the matrix M such that w'Mw is the mean squared logit difference between sentences and their counterfactuals."""
    moments = np.zeros((len(vocabulary) + 1,) * 2)
    n_pairs = 0
    for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
        pairs = [
            (sentence, counterfactual)
            for sentence in sentences[start : start + _SENTENCE_BATCH_SIZE]
            for counterfactual in generate_counterfactuals(
                sentence, settings.identity_terms
            )
        ]
        deltas = np.zeros((len(pairs), len(moments)))
        for sign, texts in zip((-1, 1), zip(*pairs)):
            rows, columns, values, _ = _vectorize(texts, vocabulary)
            deltas[rows, columns] += sign * values
        changed_columns = np.flatnonzero(deltas.any(axis=0))
        moments[np.ix_(changed_columns, changed_columns)] += (
            deltas[:, changed_columns].T @ deltas[:, changed_columns]
        )
        n_pairs += len(pairs)
    return moments / max(n_pairs, 1)


def _fit_logistic_regression(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    penalty: np.ndarray,
    ridge: float,
    max_iterations: int = 30,
) -> np.ndarray:
    """Return the weights that minimise the class-balanced log loss plus w'(penalty + ridge * I)w, using Newton's method."""
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]
    penalty = penalty + ridge * np.eye(len(penalty))

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights.astype(np.float32)
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + weights @ penalty @ weights
        )

    weights = np.zeros(len(penalty))
    for _ in range(max_iterations):
        scores = _sigmoid(design_matrix @ weights.astype(np.float32))
        gradient = (sample_weights * (scores - labels)).astype(
            np.float32
        ) @ design_matrix + 2 * penalty @ weights
        weighted_design = (
            design_matrix
            * np.sqrt(sample_weights * scores * (1 - scores)).astype(np.float32)[
                :, None
            ]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + 2 * penalty, gradient
        )
        current_loss = compute_loss(weights)
        while np.abs(step).max() > 1e-3 and compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-3:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
