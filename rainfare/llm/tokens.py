"""Tokenise texts with a byte-level BPE vocabulary in tiktoken's rank format."""

import base64
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainfare.llm.batches import (
    Batches,
    decode_texts,
    cumulative_offsets,
    split_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation regex for the default vocabulary, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_READ_BATCH_BYTES = 2**22
_MAX_WHITESPACE_RUN = 25_000


def tokenize(
    docs: DataFrame, vocabulary_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id` and the `tokens` of the full `text` for each row of `docs`, followed by an end-of-text token.

    `vocabulary_path` is a rank file that is read on the driver and shipped with the tasks. It defaults to
    `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory. The end-of-text token is the first id past the vocabulary.

    Special-token strings are encoded as ordinary text. Null and empty texts have no tokens. Whitespace runs longer
    than 25,000 characters are tokenised in chunks.
    """
    vocabulary_bytes = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()

    def encode_batches(batches: Batches) -> Batches:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        end_of_text = [max(ranks.values()) + 1]

        def encode_text(text: str) -> np.ndarray:
            chunks = [
                *map(encoding.encode_ordinary, _split_long_whitespace_runs(text)),
                end_of_text if text else [],
            ]
            return np.concatenate([np.array(chunk, np.int32) for chunk in chunks])

        for batch in split_batches(batches, _READ_BATCH_BYTES):
            encoded = list(map(encode_text, decode_texts(batch)))
            offsets = cumulative_offsets([len(tokens) for tokens in encoded]).astype(
                np.int32
            )
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate(encoded))
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, tokens array<int>"
    )


def _split_long_whitespace_runs(text: str) -> list[str]:
    """Split `text` only inside whitespace runs long enough to overflow the regex engine's stack."""
    split_points = [
        i
        for i in range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN)
        if text[i - _MAX_WHITESPACE_RUN : i + 1].isspace()
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
