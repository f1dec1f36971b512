"""Token ids, round trips and token counts of whole documents."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import bpe
from botsieve.llm.frames import map_texts
from botsieve.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Documents with more tokens do not fit a training window.
TOKEN_LIMIT = 512


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids: the token ids of each whole text, as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Repeated rows and rows without a doc_id are encoded like any other.
    """
    return map_texts(docs, "ids binary", lambda texts: {"ids": bpe.load(vocabulary).encode(texts)})


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each whole text, decode the ids again and return digests of both, in one pass.

    ids_sha256 is over the decimal ids joined by commas, decoded_sha256 over the decoded text in
    UTF-8. Null and empty texts have 0 tokens and the digests of the empty string.
    """
    def compute(texts: list[str]) -> dict[str, list]:
        pairs = bpe.load(vocabulary)
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for packed in pairs.encode(texts):
            ids = np.frombuffer(packed, "<u4").tolist()
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
        return out

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than `limit` tokens.

    Words that are proven to be one token are counted without merging. Null and empty texts count 0.
    """
    counted = map_texts(docs, "n_bytes long, n_tokens long", lambda texts: {
        "n_bytes": [len(t.encode()) for t in texts], "n_tokens": bpe.load(vocabulary).count(texts)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, to prove that no text changes on the way."""
    return round_trip(read_table(spark, tables_dir, "documents"), default_vocabulary())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document, to plan training budgets."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())
