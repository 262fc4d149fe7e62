"""Quality rules: reject documents whose character or common-word distributions diverge from every known language.

Uses only built-in expressions. Scoring is a single pass with no shuffle; references are embedded as plan literals.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log2,
    map_contains_key,
    map_values,
    median,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from rainfare.llm.columns import (
    array_sum,
    nested_literal,
    let,
    split_words,
    text_or_empty,
    value_counts,
    with_struct_fields,
)
from rainfare.session import materialize, run_concurrently

# In order: lowercase and caseless letters plus whitespace, uppercase letters, digits, and prose punctuation.
# All remaining characters fall into an implicit final symbol class.
CHARACTER_CLASSES = (
    r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}]+",
    r"\p{L}+",
    r"\p{N}+",
    r"[.,;:?'\"()\p{Pd}\p{Pi}\p{Pf}¿。、，]+",
)

MAX_LANGUAGES = 1000

_REFERENCES_TYPE = "array<struct<lang:string, class_shares:array<double>, word_shares:map<string,double>>>"
_RULE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words in a language's typical prose."""

    lang: str
    class_shares: list[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The distance limits are base-2 Jensen-Shannon distances, from 0 to 1, and apply to long texts. Short texts have more
    sampling noise, so `noise_allowance` times the expected divergence for their word count is added as a tolerance.
    Texts below `min_words` are too short for a reliable histogram and are rejected regardless of distance.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.28
    noise_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    num_common_words: int = 24,
    max_word_length: int = 6,
    min_documents: int = 3,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` with at least `min_documents` non-empty documents, using all of them.

    The input needs no pre-filtering: class shares are medians over documents, and a word equal to both its neighbours
    is not counted. Common words are the most frequent of up to `max_word_length` characters, with ties broken by word.
    """
    labelled_docs = docs.select("lang", "text").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    class_shares, word_counts = run_concurrently(
        docs.sparkSession,
        lambda: _median_class_shares(labelled_docs, min_documents)
        .limit(MAX_LANGUAGES + 1)
        .collect(),
        lambda: materialize(_word_counts(labelled_docs, max_word_length)),
    )
    if len(class_shares) > MAX_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} values.")
    totals = dict(word_counts.groupBy("lang").sum("count").collect())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        word_counts.dropna()
        .withColumn("place", rank)
        .filter(col("place") <= num_common_words)
    )
    word_shares = defaultdict(dict)
    for lang, word, count, _ in sorted(top_words.collect()):
        word_shares[lang][word] = count / totals[lang]
    return [
        LanguageReference(
            lang, [share / (sum(shares) or 1) for share in shares], word_shares[lang]
        )
        for lang, shares in sorted(class_shares)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full `text`, replacing columns with the same names:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, and `n_repeat_words` (words in a repeated word trigram);
    - `base_failed`: the text is too short or too repetitive; `kept`: it is neither, and is close to a reference;
    - `nearest_lang`, `class_distance`, `word_distance`: the best-matching reference and the distances to it.

    The `lang` column is ignored, so wrong or null labels have no effect. Null text is treated as empty and fails the
    base rules. Ties are broken by language name. Without references, the last three columns are null and only the
    base rules apply.
    """
    text = text_or_empty()
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )
        return struct(
            size(words).alias("n_words"),
            F.length(array_join(words, "")).alias("word_chars"),
            F.length(regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
            let(
                lines, lambda values: size(values) - size(array_distinct(values))
            ).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _count_character_classes(text).alias("classes"),
            value_counts(F.filter(words, lambda word: word.isin(vocabulary))).alias(
                "common"
            ),
        )

    def apply_thresholds(metrics: Column, nearest: Column) -> Column:
        counts = {name: metrics[name].cast("long") for name in _RULE_COUNT_COLUMNS}
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeated_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < thresholds.min_words) | is_repetitive
        return struct(
            *[count.alias(name) for name, count in counts.items()],
            base_failed.alias("base_failed"),
            (~base_failed & coalesce(nearest["excess"] <= 1, lit(True))).alias("kept"),
            *[
                nearest[name].alias(name)
                for name in ("nearest_lang", "class_distance", "word_distance")
            ],
        )

    def evaluate_metrics(metrics: Column) -> Column:
        reference_array = nested_literal(
            [asdict(reference) for reference in references], _REFERENCES_TYPE
        )
        nearest = array_min(
            transform(
                reference_array,
                lambda reference: _compare_to_reference(metrics, reference, thresholds),
            )
        )
        return let(
            when(metrics["n_words"] > 0, nearest),
            lambda best_match: apply_thresholds(metrics, best_match),
        )

    return with_struct_fields(
        docs, let(let(split_words(text), compute_metrics), evaluate_metrics)
    )


def _median_class_shares(labelled_docs: DataFrame, min_documents: int) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are rounded so that the exact median needs at most 10,001 counters, regardless of the document count.
    """
    class_counts = with_struct_fields(
        labelled_docs,
        struct(
            _count_character_classes(col("text")).alias("n"),
            F.length("text").alias("size"),
        ),
    )
    medians = [
        median(F.round(col("n")[i] / col("size"), 4))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    language_stats = class_counts.groupBy("lang").agg(
        array(*medians), F.count("*").alias("documents")
    )
    return language_stats.filter(col("documents") >= min_documents).drop("documents")


def _word_counts(labelled_docs: DataFrame, max_word_length: int) -> DataFrame:
    """Count occurrences per language and word, grouping words longer than `max_word_length` under null."""
    filtered_words = let(
        split_words(col("text")),
        lambda words: F.filter(
            words,
            lambda word, i: ~(
                word.eqNullSafe(get(words, i - 1)) & word.eqNullSafe(get(words, i + 1))
            ),
        ),
    )
    word_key = when(F.length("word") <= max_word_length, col("word")).alias("word")
    return (
        labelled_docs.select("lang", explode(filtered_words).alias("word"))
        .groupBy("lang", word_key)
        .count()
    )


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by removing each class in turn. A cheap pre-pass strips most of the first class."""

    def count_classes(
        length: Column, remaining: Column, patterns: Sequence[str]
    ) -> Column:
        if not patterns:
            return array(length)
        return let(
            regexp_replace(remaining, patterns[0], ""),
            lambda stripped: concat(
                array(length - F.length(stripped)),
                count_classes(F.length(stripped), stripped, patterns[1:]),
            ),
        )

    return count_classes(
        F.length(text), regexp_replace(text, "[a-z ]+", ""), CHARACTER_CLASSES
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated word trigram.

    Sorting makes duplicates adjacent. Candidates are found by hash, then the few that remain are verified by text.
    """

    def find_duplicates(
        entries: Column, is_same_trigram: Callable[[Column, Column], Column]
    ) -> Column:
        def find_adjacent_duplicates(sorted_entries: Column) -> Column:
            indices = sequence(lit(0), size(sorted_entries))
            pair_starts = F.filter(
                indices,
                lambda i: is_same_trigram(
                    get(sorted_entries, i), get(sorted_entries, i + 1)
                ),
            )
            return array_distinct(
                flatten(
                    transform(
                        pair_starts,
                        lambda i: array(sorted_entries[i], sorted_entries[i + 1]),
                    )
                )
            )

        return let(sort_array(entries), find_adjacent_duplicates)

    def to_hash_entry(third_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(words[start], words[start + 1], third_word).cast("long"), 32
            )
            + start
        )

    def to_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return concat_ws(
            " ", words[start], words[start + 1], words[start + 2], start.cast("string")
        )

    hashes = transform(F.slice(words, 3, size(words)), to_hash_entry)
    candidates = transform(
        find_duplicates(
            hashes, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
        ),
        to_text_entry,
    )
    duplicates = find_duplicates(
        candidates,
        lambda left, right: substring_index(left, " ", 3)
        == substring_index(right, " ", 3),
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _compare_to_reference(
    metrics: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    """Return a struct of the class and word distances to a reference.

    The first field, and so the sort key, is `excess`: the larger of the two distance-to-threshold ratios.
    """
    word_shares = reference["word_shares"]
    n_words = metrics["n_words"]
    n_chars = array_sum(metrics["classes"])

    def compute_word_divergence(word_counts: Column) -> Column:
        common_overlaps = transform(
            word_counts,
            lambda word: _js_bin_overlap(
                word["n"] / n_words, word_shares[word["value"]]
            ),
        )
        other_overlap = _js_bin_overlap(
            1 - array_sum(word_counts["n"]) / n_words,
            1 - array_sum(map_values(word_shares)),
        )
        return 1 - array_sum(common_overlaps) - other_overlap

    def compute_max_divergence(max_distance: float, num_bins: Column) -> Column:
        return (
            max_distance**2
            + thresholds.noise_allowance / (8 * math.log(2)) * num_bins / n_words
        )

    def build_result(divergences: Column) -> Column:
        class_divergence, word_divergence = (
            greatest(divergences[i], lit(0.0)) for i in range(2)
        )
        excess = greatest(
            class_divergence
            / compute_max_divergence(
                thresholds.max_class_distance, lit(len(CHARACTER_CLASSES))
            ),
            word_divergence
            / compute_max_divergence(thresholds.max_word_distance, size(word_shares)),
        )
        return struct(
            sqrt(excess).alias("excess"),
            reference["lang"].alias("nearest_lang"),
            sqrt(class_divergence).alias("class_distance"),
            sqrt(word_divergence).alias("word_distance"),
        )

    class_overlaps = zip_with(
        metrics["classes"],
        reference["class_shares"],
        lambda n, share: _js_bin_overlap(n / n_chars, share),
    )
    matched_counts = F.filter(
        metrics["common"], lambda word: map_contains_key(word_shares, word["value"])
    )
    return let(
        array(
            1 - array_sum(class_overlaps), let(matched_counts, compute_word_divergence)
        ),
        build_result,
    )


def _js_bin_overlap(share: Column, other_share: Column) -> Column:
    """Return one bin's overlap between two histograms. Their Jensen-Shannon divergence is 1 minus the total overlap."""

    def compute_overlap(shares: Column) -> Column:
        p, q = shares[0], shares[1]
        return when(
            (p > 0) & (q > 0), (p * log2(1 + q / p) + q * log2(1 + p / q)) / 2
        ).otherwise(0.0)

    return let(array(share, other_share), compute_overlap)
