"""Small test corpora. All languages and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ro mi tu se na li po de va".split(),
    "bb": "sch ung ber ach tz ein ö keit pf ü".split(),
    "cc": "eau é qui on elle ç ier oi aux è".split(),
}
COMMON_WORDS = {
    "aa": "ta no wi su ke".split(),
    "bb": "der und ist zu mit".split(),
    "cc": "le et du pas sur".split(),
}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES[lang], k=4))
        )
        for _ in range(num_words)
    )


def make_documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by language and source."""
    rows_with_defaults = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return table(spark, rows_with_length, DOCUMENTS_SCHEMA).repartition(num_partitions)


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def edge_case_rows():
    """Return rows covering nulls in each column, texts with no words, very long texts, a duplicate row and a reused ID."""
    return [
        (900, None, None, None),
        (901, "", "aa", "web"),
        (902, " \t\n\x0b\x0c\r ", "bb", None),
        (903, "12 34 !?", None, "web"),
        (904, generate_text("aa", 30_000, "long"), "aa", "web"),
        (905, "x" * 70_000, "aa", "web"),
        (906, generate_text("bb", 80, "twice"), "bb", "web"),
        (906, generate_text("bb", 80, "twice"), "bb", "web"),
        (907, generate_text("cc", 80, "one"), "cc", "web"),
        (907, generate_text("cc", 80, "other"), "cc", "web"),
        (None, generate_text("aa", 80, "nameless"), "aa", "web"),
        (-5, "İstanbul 🙂 ÉCOLE\x00 a b\x85c", "cc", "web"),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    column_names = (
        "n_words kept score predicted fingerprint component_id text_hash shard visitor block rows row bytes count cell "
        "tokens probability sampled topic position shingle template kept_text removed_spans spans end place draw a.b"
    )
    return df.withColumns({name: lit("clash") for name in column_names.split()})
