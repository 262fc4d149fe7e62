"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Labelled documents are monolingual,
so the CRF is trained on synthetic code-switched sequences spliced from them, from which it also learns the language
transition scores. A document's language is the one with the highest expected word count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from rainfare.llm.batches import (
    Batches,
    decode_texts,
    cumulative_offsets,
    splitmix64,
    split_batches,
    build_struct_list_array,
)
from rainfare.llm.columns import nested_literal
from rainfare.llm.crf import ForwardBackwardLattice
from rainfare.llm.letters import WordBatch, iter_word_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 250

_AFFIX_LENGTHS = (1, 3, 4)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_LEXICON_COUNT = 3
_LATTICE_BYTES = 2**25
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start:long, end:long, lang:string>>"


@dataclass(frozen=True)
class TrainingSettings:
    """The CRF is trained on one excerpt of `excerpt_chars` characters from each of up to `sample_per_language`
    documents per language. Features are hashed to 2 ** `feature_bits` weights per language.
    """

    sample_per_language: int = 400
    excerpt_chars: int = 600
    feature_bits: int = 16
    updates: int = 150
    sequences_per_update: int = 32
    max_run_words: int = 16
    learning_rate: float = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters, indexed as `weights[language, feature]` and `transitions[previous, next]`. `lexicon_words` holds
    the sorted hashes of common words, and `lexicon_sets` a hash of the set of languages in which each is common.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_sets: np.ndarray

    def features(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices for each word, and the bigram and trigram feature indices for each letter."""
        word_hashes = words.whole()
        lexicon_indices = np.searchsorted(self.lexicon_words[:-1], word_hashes)
        in_lexicon = self.lexicon_words[lexicon_indices] == word_hashes
        word_features = [
            word_hashes * in_lexicon,
            self.lexicon_sets[lexicon_indices] * in_lexicon,
        ]
        word_features += [
            hash_affixes(length)
            for hash_affixes in (words.prefixes, words.suffixes)
            for length in _AFFIX_LENGTHS
        ]
        bigrams = (
            words.codes[:-2] * _NGRAM_HASH_MULTIPLIER + words.codes[1:-1]
        ) * _NGRAM_HASH_MULTIPLIER
        trigrams = (bigrams + words.codes[2:]) * _NGRAM_HASH_MULTIPLIER
        is_letter = words.codes[1:-1] != 0
        num_features = self.weights.shape[1]
        ngram_features = np.stack([bigrams[is_letter], trigrams[is_letter]]) >> (
            33 - num_features.bit_length()
        )
        return (np.stack(word_features) & (num_features - 1)).view(
            np.int64
        ), ngram_features.astype(np.int64)

    def emissions(self, words: WordBatch) -> np.ndarray:
        """Return emission scores with one row per language and one column per word."""
        word_features, ngram_features = self.features(words)
        word_offsets = cumulative_offsets(words.ends - words.starts)[:-1]
        scores = np.empty((len(self.languages), len(word_offsets)), np.float32)
        for row, weights in zip(scores, self.weights):
            np.add.reduceat(
                weights.take(ngram_features).sum(axis=0), word_offsets, out=row
            )
            row += weights.take(word_features).sum(axis=0)
        return scores


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model using only the `text` and `lang` columns. Rows with a null language or no letters are skipped."""
    labelled_docs = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} values.")
    # Downsample first so that the shuffle size per language does not grow with the corpus.
    sample_moduli = {
        lang: max(count // (2 * settings.sample_per_language), 1)
        for lang, count in doc_counts.items()
    }
    sample_hash = xxhash64("text", "lang")
    downsampled_docs = labelled_docs.filter(
        pmod(
            sample_hash, nested_literal(sample_moduli, "map<string,long>")[col("lang")]
        )
        == 0
    )
    start = 1 + pmod(
        F.hash("text"), greatest(F.length("text") - settings.excerpt_chars + 1, lit(1))
    )
    excerpt = substring("text", start, lit(settings.excerpt_chars)).alias("excerpt")
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("excerpt")))
    sample = (
        downsampled_docs.select("lang", excerpt).distinct().withColumn("place", rank)
    )
    excerpts_by_language = {}
    for row in sorted(
        sample.filter(col("place") <= settings.sample_per_language).collect()
    ):
        excerpts_by_language.setdefault(row.lang, []).append(row.excerpt)
    return _train(
        {language: " ".join(texts) for language, texts in excerpts_by_language.items()},
        settings,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in `text`, in a single pass with no shuffle. Returns per row:

    - `doc_id`, `lang_pred` (ties broken by name) and `score`, the expected fraction of words in that language;
    - `spans`: runs of consecutive words with the same most likely language, as half-open code point offsets.

    Null text or text without letters gets "und", score 0 and no spans, as does all text if there was no training data.
    """

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches(
            batches, _LATTICE_BYTES // max(len(model.languages), 4)
        ):
            yield _predict_batch(batch, model)

    input_df = docs.select(col("doc_id").cast("long"), "text")
    if model.languages == (UNDETERMINED,):
        input_df = input_df.withColumn("text", lit(""))
    return input_df.mapInArrow(predict_batches, _RESULT_SCHEMA)


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    chunks = (
        (
            model.emissions(words),
            text_indices,
            words.starts + offsets,
            words.ends + offsets,
        )
        for words, text_indices, offsets in iter_word_batches(decode_texts(batch))
    )
    emissions, text_indices, starts, ends = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
    )
    word_counts = np.bincount(text_indices, minlength=len(batch))
    marginals = ForwardBackwardLattice(
        emissions.T, word_counts, model.transitions
    ).marginals()

    expected_counts = np.stack(
        [np.bincount(text_indices, column, len(batch)) for column in marginals.T]
    )
    labels = marginals.argmax(axis=1)
    is_span_start = np.ones(len(labels), bool)
    is_span_start[1:] = (np.diff(labels) != 0) | (np.diff(text_indices) != 0)
    language_names = pa.array([*model.languages, UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": language_names.take(
                np.where(
                    word_counts > 0,
                    expected_counts.argmax(axis=0),
                    len(model.languages),
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
            ),
            "spans": build_struct_list_array(
                np.bincount(text_indices[is_span_start], minlength=len(batch)),
                start=starts[is_span_start],
                end=ends[np.roll(is_span_start, -1)],
                lang=language_names.take(labels[is_span_start]),
            ),
        }
    )


def _train(
    text_by_language: dict[str, str], settings: TrainingSettings
) -> LanguageModel:
    """Train the CRF with AdaGrad, maximising the conditional likelihood of synthetic code-switched sequences."""
    words_by_language, lexicon = [], {0: 0}
    for label, text in enumerate(text_by_language.values(), start=1):
        words = WordBatch([text])
        words_by_language.append(
            [
                text[start - 1 : end - 1]
                for start, end in zip(words.starts.tolist(), words.ends.tolist())
            ]
        )
        hashes, counts = np.unique(words.whole(), return_counts=True)
        for word_hash in hashes[counts >= _MIN_LEXICON_COUNT].tolist():
            lexicon[word_hash] = (
                lexicon.get(word_hash, 0) * (MAX_LANGUAGES + 1) + label
            ) % 2**64
    lexicon_words, language_sets = np.array(sorted(lexicon.items()), np.uint64).T
    languages = tuple(text_by_language) or (UNDETERMINED,)
    weights = np.zeros((len(languages), 2**settings.feature_bits), np.float32)
    model = LanguageModel(
        languages,
        weights,
        np.zeros((len(languages),) * 2),
        lexicon_words.copy(),
        splitmix64(language_sets),
    )

    rng = np.random.default_rng(0)
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(settings.updates if len(languages) > 1 else 0):
        sequences, labels = _sample_mixed_language_sequences(
            words_by_language, settings, rng
        )
        for parameter, accumulator, gradient in zip(
            parameters,
            accumulators,
            _compute_gradients(model, WordBatch(sequences), labels),
        ):
            accumulator += gradient**2
            parameter += settings.learning_rate * gradient / np.sqrt(accumulator)
    return model


def _sample_mixed_language_sequences(
    words_by_language: Sequence[list[str]],
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[list, np.ndarray]:
    """Sample sequences of one to four word spans from random languages, and return them with per-word labels."""
    sequences, labels = [], []
    for _ in range(max(settings.sequences_per_update, 8 * len(words_by_language))):
        sequence = []
        for label in rng.integers(len(words_by_language), size=rng.integers(1, 5)):
            start = rng.integers(max(len(words_by_language[label]), 1))
            span = words_by_language[label][
                start : start + rng.integers(1, settings.max_run_words + 1)
            ]
            sequence += span
            labels += [label] * len(span)
        sequences.append(" ".join(sequence))
    return sequences, np.array(labels, np.int64)


def _compute_gradients(
    model: LanguageModel, words: WordBatch, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the feature weights and transitions."""
    lattice = ForwardBackwardLattice(
        model.emissions(words).T, words.counts, model.transitions
    )
    observed = np.eye(len(model.languages))[labels]
    word_features, ngram_features = model.features(words)
    word_indices = np.arange(len(labels))
    letter_to_word = word_indices.repeat(words.ends - words.starts)
    features = np.concatenate([*word_features, *ngram_features])
    feature_to_word = np.concatenate(
        [word_indices] * len(word_features) + [letter_to_word] * len(ngram_features)
    )
    errors = (observed - lattice.marginals()).T
    weight_gradients = np.stack(
        [
            np.bincount(features, error[feature_to_word], model.weights.shape[1])
            for error in errors
        ]
    )
    pair_starts = np.flatnonzero(np.diff(words.text_of) == 0)
    return (
        weight_gradients.astype(np.float32),
        observed[pair_starts].T @ observed[pair_starts + 1]
        - lattice.expected_transitions(),
    )
