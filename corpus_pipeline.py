"""From raw documents to piece ids: filter, remove duplicates, mix sources and encode.

`run(spark, root)` takes `documents.parquet` under `root` through all stages. Each stage
works on what the stage before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import stored
from tandem.llm.exact_dedup import drop_duplicate_texts
from tandem.llm.mixing import mix
from tandem.llm.quality_rules import keep_good
from tandem.llm.sentencepiece import MODEL, encode
from tandem.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are probably good."""
    return keep_good(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicate_texts(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document: doc_id, source, ids and whether they decode to its text again (round_trip)."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode(docs.select("doc_id", "source", "text"), model_file).drop("text")


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", remove_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of the filtered and mixed corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
