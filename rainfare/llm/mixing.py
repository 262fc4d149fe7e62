"""Mix sources to target weights using iterative proportional fitting, or raking (Deming and Stephan, 1940).

Documents are aggregated into cells, one per combination of the dimensions being balanced (e.g. source, language,
topic). Cell sampling probabilities are fitted to each marginal in turn, and each document is then sampled with its
cell's probability. Only built-in expressions are used, and the documents themselves are not shuffled as long as the
cell table is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rainfare.llm.columns import nested_literal, quoted, value_counts
from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 4
_CELLS_PER_TASK = 200_000
_MAX_WEIGHT = 1e9
_RANDOM_BITS = 53


@dataclass(frozen=True)
class Marginal:
    """Target distribution of tokens over the values of the expression `of`.

    `weights` maps each value, cast to string, to its relative weight. Unlisted values and nulls get zero weight, and
    values absent from the data are ignored. Without `weights`, each value is weighted by its token count raised to
    `exponent`: 1 preserves the original proportions and 0 makes them uniform. In that case, null is treated like any
    other value.
    """

    of: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.weights is not None and not all(
            0 <= weight < float("inf") for weight in self.weights.values()
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        return coalesce(
            nested_literal(dict(self.weights), "map<string,double>")[
                value.cast("string")
            ],
            lit(0.0),
        )


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_fraction: float,
    *,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return all rows of `docs` with a sampling `probability` and a `sampled` flag, replacing those columns if present.

    In expectation, the sample contains `token_fraction` of all `tokens`, distributed according to `marginals`.
    Sampling is without replacement, so a value with fewer tokens than its target is included in full. If marginals
    conflict, the first takes precedence. Raking stops when an iteration changes no probability by more than
    `tolerance`, or after `max_sweeps` iterations.

    Sampling uses a hash of `doc_id` and `seed`, so it is deterministic across retries. Rows with the same ID share a
    random value, as do all rows with a null ID. Rows with a null or non-positive token count have probability 0.
    """
    dimension_cols = [
        marginal.of.alias(f"value_{i}") for i, marginal in enumerate(marginals)
    ]
    passthrough_cols = docs.drop("probability", "sampled").columns
    draw = (
        shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    keyed_docs = docs.select(
        struct(*map(quoted, passthrough_cols)).alias("row"),
        inline(
            array(
                struct(
                    struct(*dimension_cols).alias("cell"),
                    tokens.alias("tokens"),
                    draw.alias("draw"),
                )
            )
        ),
    )
    cells = (
        keyed_docs.filter(col("tokens") > 0)
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
    )
    cell_probabilities = _rake(cells, marginals, token_fraction, tolerance, max_sweeps)
    probability = when(col("tokens") > 0, col("probability")).otherwise(0.0)
    return keyed_docs.join(
        broadcast_if_small(cell_probabilities), "cell", "left"
    ).select(
        "row.*",
        probability.alias("probability"),
        (col("draw") < probability).alias("sampled"),
    )


def keyword_topic(words: Column, num_topics: int, min_length: int = 7) -> Column:
    """Assign a pseudo-topic to unlabelled text by hashing its most frequent long word into `num_topics` buckets.

    Return null if no word is at least `min_length` bytes long.
    """
    long_words = F.filter(words, lambda word: octet_length(word) >= min_length)
    word_counts = transform(
        value_counts(transform(long_words, lambda word: xxhash64(word))),
        lambda entry: struct(entry["n"].alias("n"), entry["value"].alias("hash")),
    )
    return pmod(array_max(word_counts)["hash"], lit(num_topics)).cast("int")


def _rake(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit cell weights to the marginals and return each `cell` with its `probability` (the weight capped at 1)."""
    cells, totals = materialize_with_metrics(
        cells, cells=count("*"), tokens=F.sum("tokens")
    )
    cells = cells.select("cell", "cell.*", "tokens")
    weighted = cells.withColumn("weight", lit(float(token_fraction)))
    for i, marginal in enumerate(marginals):
        targets = _compute_token_targets(
            cells, f"value_{i}", marginal, token_fraction * (totals["tokens"] or 0)
        )
        join_cond = col(f"value_{i}").eqNullSafe(col("value"))
        weighted = weighted.join(
            broadcast_if_small(targets.toDF("value", f"target_{i}")), join_cond
        ).drop("value")

    probability = least("weight", lit(1.0))
    for completed_sweeps in range(0, max_sweeps, _ITERATIONS_PER_CHECKPOINT):
        if totals["cells"] <= _CELLS_PER_TASK:
            # The cells fit in one task, so use a single partition to avoid shuffles between the windows below.
            weighted = weighted.coalesce(1)
        for _ in range(min(_ITERATIONS_PER_CHECKPOINT, max_sweeps - completed_sweeps)):
            weighted = weighted.withColumn("before", probability)
            for i in reversed(range(len(marginals))):
                expected_tokens = F.sum(probability * col("tokens")).over(
                    Window.partitionBy(f"value_{i}")
                )
                factor = coalesce(try_divide(f"target_{i}", expected_tokens), lit(0.0))
                weighted = weighted.withColumn(
                    "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
                )
        weighted, metrics = materialize_with_metrics(
            weighted, most=F.max(F.abs(probability - col("before")))
        )
        if (metrics["most"] or 0) <= tolerance:
            break
    return weighted.select("cell", F.round(probability, 12).alias("probability"))


def _compute_token_targets(
    cells: DataFrame, value: str, marginal: Marginal, token_budget: float
) -> DataFrame:
    """Return the target token count for each value of a marginal."""
    weights = cells.groupBy(value).agg(
        marginal.weight(col(value), F.sum("tokens")).alias("weight")
    )
    total_weight = weights.agg(F.sum("weight")).first()[0]
    return weights.select(
        value, col("weight") * (token_budget / total_weight if total_weight else 0.0)
    )
