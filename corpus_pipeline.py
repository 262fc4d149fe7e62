"""Build a training corpus from raw documents: filter, deduplicate documents and passages, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. See `rainfare.llm.stages`
for how each stage handles nulls, empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rainfare.llm import stages
from rainfare.llm.queries import read_table
from rainfare.session import build_session, get_shared_dir
from rainfare.sources.files import Location, ManagedFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or not natural language."""
    return stages.drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return stages.drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return stages.remove_duplicate_passages(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics."""
    return stages.sample_training_mix(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences."""
    return stages.pack_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training sequence layout.

    Each stage's output is written as Parquet to `<output_dir>/<stage name>` and read back for the next stage. This
    limits recomputation after an executor loss to part of one stage and makes intermediate results easy to inspect.
    `output_dir` defaults to a new directory under the shared checkpoint directory.
    """
    output_dir = (
        output_dir
        or ManagedFolder(
            Location(spark, f"{get_shared_dir(spark)}/rainfare-corpus")
        ).path
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
