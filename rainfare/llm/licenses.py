"""License detection: MinHash LSH over sliding windows finds candidate templates, and exact containment verifies them.

Templates are split into chunks of up to `stride` shingles. Windows of twice that length start every `stride` shingles
of a document, so any chunk that appears in it is fully contained in one window. The chunk size then gives a lower
bound on their Jaccard similarity, and the chunk is indexed with the most selective bands that still collide with high
probability at that bound.

Uses only built-in Spark expressions. Shingles that appear in no template cannot contribute to containment, so they are
filtered out at read time. This increases window similarity and keeps the shuffle small.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rainfare.llm.columns import nested_literal, let, text_or_empty
from rainfare.llm.license_templates import TEMPLATES, Template
from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize, materialize_with_metrics


@dataclass(frozen=True)
class ScanSettings:
    """License scan parameters. A document matches a template if it contains at least `min_containment` of the
    template's shingles. LSH misses a chunk that meets this threshold with probability at most `max_miss`.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    stride: int = 8
    hashes: int = 144
    max_miss: float = 1e-4

    def miss_probability(self, chunk_size: int, rows_per_band: int) -> float:
        """Return the probability that no band collides, assuming worst-case similarity between window and chunk."""
        min_overlap = math.ceil(self.min_containment * chunk_size)
        similarity = min_overlap / (2 * self.stride + chunk_size - min_overlap)
        return (1 - similarity**rows_per_band) ** (self.hashes // rows_per_band)

    def band_rows(self, chunk_size: int) -> int:
        """Return the largest number of rows per band that satisfies `max_miss` for a chunk of this size."""
        valid = [
            rows
            for rows in range(1, self.hashes + 1)
            if self.miss_probability(chunk_size, rows) <= self.max_miss
        ]
        if not valid:
            raise ValueError(
                f"{self.hashes} hashes are too few to miss no more than {self.max_miss}."
            )
        return max(valid)


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and matching template. Reads only `doc_id` and the full `text`.

    `template` is the index into `templates` and `license` is its name. `containment` is the exact fraction of the
    template's shingles found in the text, and `first_word` is the zero-based word offset of the first match. Null and
    empty texts match nothing. Rows with the same id, including null, are treated as parts of one document.
    Raises ValueError if a template is shorter than one shingle.
    """
    templates_df = _shingle_templates(docs.sparkSession, templates, settings)
    lookup = templates_df.select(
        "template",
        "license",
        F.size(array_distinct("shingles")).alias("size"),
        explode(array_distinct("shingles")).alias("shingle"),
    )
    doc_parts = docs.select("doc_id", xxhash64("text").alias("part"), "text")
    shingles = doc_parts.select(
        "doc_id",
        "part",
        posexplode(_shingles(text_or_empty(), settings)).alias("position", "shingle"),
    )
    hits = materialize(
        shingles.join(
            broadcast_if_small(lookup.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
    )

    candidates = _find_lsh_candidates(hits, templates_df, settings).toDF(
        "candidate_id", "candidate"
    )
    is_candidate = col("doc_id").eqNullSafe(col("candidate_id")) & (
        col("template") == col("candidate")
    )
    candidate_hits = hits.join(broadcast_if_small(lookup), "shingle").join(
        candidates, is_candidate, "left_semi"
    )
    scored = candidate_hits.groupBy("doc_id", "template", "license", "size").agg(
        (F.size(collect_set("shingle")) / col("size")).alias("containment"),
        F.min("position").alias("first_word"),
    )
    return scored.filter(col("containment") >= settings.min_containment).drop("size")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Aggregate `find_notices` to one row per `doc_id`: `n_licenses`, the sorted `licenses` joined by " AND ", and the
    maximum `containment`. The last two are null for documents with no license notice.
    """
    notices = find_notices(docs, templates, settings).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    license_names = sort_array(collect_set("license"))
    return notices.groupBy("doc_id").agg(
        F.size(license_names).alias("n_licenses"),
        when(F.size(license_names) > 0, array_join(license_names, " AND ")).alias(
            "licenses"
        ),
        F.max("containment").alias("containment"),
    )


def _find_lsh_candidates(
    doc_shingles: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return distinct (`doc_id`, `template`) pairs where a document window and a template chunk share an LSH band."""
    band_widths = [settings.band_rows(size) for size in range(1, settings.stride + 1)]
    stride_index = floor(col("position") / settings.stride)
    shingle_hashes = collect_set(xxhash64("shingle")).alias("members")

    template_shingles = templates_df.select(
        "template", posexplode("shingles").alias("position", "shingle")
    )
    chunks = template_shingles.groupBy("template", stride_index).agg(shingle_hashes)
    chunk_band_widths = array(lit(band_widths)[F.size("members") - 1])
    lsh_index = chunks.select(
        "template", explode(_band_keys(chunk_band_widths, settings)).alias("band")
    ).distinct()

    window_shingles = doc_shingles.withColumn(
        "window", explode(array(stride_index - 1, stride_index))
    )
    windows = window_shingles.groupBy("doc_id", "part", "window").agg(shingle_hashes)
    probes = windows.select(
        "doc_id",
        explode(_band_keys(lit(sorted(set(band_widths))), settings)).alias("band"),
    )
    return (
        probes.join(broadcast_if_small(lsh_index), "band")
        .select("doc_id", "template")
        .distinct()
    )


def _band_keys(band_widths: Column, settings: ScanSettings) -> Column:
    """Return the LSH band keys of the MinHash signature of `members`, for each width in the `band_widths` array."""

    def hash_bands(signature: Column, width: Column) -> Column:
        starts = sequence(lit(1), settings.hashes - width + 1, width)
        return transform(
            starts,
            lambda start: xxhash64(width, start, F.slice(signature, start, width)),
        )

    seeds = sequence(lit(1), lit(settings.hashes))
    minhashes = transform(
        seeds, lambda seed: array_min(transform("members", lambda x: xxhash64(seed, x)))
    )
    return let(
        minhashes,
        lambda sig: flatten(
            transform(band_widths, lambda width: hash_bands(sig, width))
        ),
    )


def _shingle_templates(
    spark: SparkSession, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    template_array = nested_literal(
        [t._asdict() for t in templates], "array<struct<license:string, text:string>>"
    )
    df = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "entry")
    )
    shingled = df.select(
        "template",
        "entry.license",
        _shingles(col("entry.text"), settings).alias("shingles"),
    )
    materialized, metrics = materialize_with_metrics(
        shingled, too_short=count_if(F.size("shingles") == 0)
    )
    if metrics["too_short"]:
        raise ValueError(
            f"Every template needs at least {settings.shingle_words} words."
        )
    return materialized


def _shingles(text: Column, settings: ScanSettings) -> Column:
    """Tokenize the text into lowercase alphanumeric words and return its shingles in order."""
    width = settings.shingle_words
    return let(
        array_remove(split(lower(text), r"[^a-z\p{L}\p{N}]+"), ""),
        lambda words: transform(
            F.slice(words, width, F.size(words)),
            lambda last_word, i: concat_ws(
                " ", *[words[i + offset] for offset in range(width - 1)], last_word
            ),
        ),
    )
