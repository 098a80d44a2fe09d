"""Near-duplicate documents by SimHash fingerprints, searched with a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import free_name, stored, utf8
from tandem.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
# XXH64 seed of the shingle hashes.
SEED = 42


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; null counts as empty, which gives zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash(utf8(text))


# --- anchors -----------------------------------------------------------------
# Two fingerprints that differ in at most 3 bits differ in at most 1 bit of their
# upper or of their lower 32 bits. Each half is covered by its own code: the
# perfect Hamming code on 31 bits (every point lies within 1 bit of exactly one
# codeword) times the free 32nd bit. A fingerprint is replicated to every anchor
# within the covering radius plus one bit of a half, 17 at most. Of two fingerprints
# that differ in at most 1 bit of a half, both are then at the anchor that covers
# the first.

_POSITIONS = np.arange(1, 32, dtype=np.uint32)
_PARITY = [np.uint32(sum(1 << (p - 1) for p in range(1, 32) if p >> i & 1)) for i in range(5)]
# For each syndrome, the 15 pairs of bit positions that lead to a codeword.
_PAIRS = np.array([[(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < (i ^ s)] if s else [0] * 15
                   for s in range(32)], np.uint32)


def anchors(half: np.ndarray) -> np.ndarray:
    """The anchors within the covering radius plus 1 bit of each 32-bit value, 17 a row.

    A value that is itself a codeword has 2; the others of its row repeat the first.
    """
    syndrome = np.zeros(len(half), np.uint32)
    for i, mask in enumerate(_PARITY):
        syndrome |= (np.bitwise_count(half & mask).astype(np.uint32) & 1) << np.uint32(i)
    flip = np.where(syndrome > 0, np.uint32(1) << (np.maximum(syndrome, 1) - 1), 0).astype(np.uint32)
    home = half ^ flip
    near = half[:, None] ^ _PAIRS[syndrome]
    near[syndrome == 0] = home[syndrome == 0, None]
    return np.column_stack([home, home ^ np.uint32(1 << 31), near])


def _replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to the anchors of both of its halves."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
        for part, half in enumerate((prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32))):
            sent = anchors(half.astype(np.uint32))
            new = np.ones(sent.shape, bool)
            new[:, 2:] = sent[:, 2:] != sent[:, :1]
            anchor = sent.astype(np.int64) | np.int64(part << 32)
            copies = np.broadcast_to(prints.view(np.int64)[:, None], sent.shape)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), pa.array(copies[new])], ["anchor", "fingerprint"])


def _cells(sent: DataFrame, limit: int) -> DataFrame:
    """Add `cell`: 0, but anchors with more than `limit` fingerprints are split into pairs of blocks.

    Any two fingerprints of a split anchor still meet in one cell, so no link is
    lost, and no task holds more than about twice `limit` fingerprints of an anchor.
    """
    hot = sent.groupBy("anchor").count().where(F.col("count") > limit)
    blocks = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    split = sent.join(hot, "anchor", "left").withColumn("blocks", blocks).withColumn("own", own)
    return split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "anchor", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("cell"), "fingerprint")


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within `max_bits`: fewer than there are fingerprints.

    A walk from one fingerprint to the next: each is compared once with those not yet reached.
    """
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                queue.extend(found)


def _links_of_groups(starts: np.ndarray, sizes: np.ndarray, prints: np.ndarray, max_bits: int
                     ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):  # small groups of one size: all at once
        rows = prints[starts[sizes == size][:, None] + np.arange(size)]
        for i in range(size - 1):
            for j in range(i + 1, size):
                near = np.bitwise_count(rows[:, i] ^ rows[:, j]) <= max_bits
                yield rows[near, i], rows[near, j]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        yield from spanning_links(prints[start:start + size], max_bits)


def _compare(max_bits: int):
    """Compare the fingerprints of each (anchor, cell); rows come sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in _and_end(batches):
            if batch is not None:
                own = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "cell")])
                keys = np.concatenate([keys, own])
                prints = np.r_[prints, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)]
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            cut = len(keys) if batch is None else starts[-1]  # the last group may go on in the next batch
            starts = starts[starts < cut]
            found = list(_links_of_groups(starts, np.diff(np.r_[starts, cut]), prints, max_bits))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            keys, prints = keys[cut:], prints[cut:]

    return run


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = 1 << 16) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within `max_bits` bits (3 at most).

    Not every close pair is listed, but two fingerprints are connected through
    links exactly if they are through close pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the covering code finds differences of up to 3 bits")
    sent = prints.select("fingerprint").distinct().mapInArrow(_replicas, "anchor long, fingerprint long")
    cells = _cells(sent, limit).repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
    return cells.mapInArrow(_compare(max_bits), "a long, b long").distinct()


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Key, hash of the text and fingerprint of every row, and `first`, the same key and hash of its group's first row.

    Rows are in order of key, then hash; null keys come last.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"),
                              fingerprints(docs, text, shingle_words).alias("fingerprint")), "fingerprints")
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "hash")
    first = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(named.drop("first").join(names, "component").drop("component"), "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most `max_bits` differing bits.

    Returns one row per input row: key, fingerprint (16 hex digits) and
    component_id, the smallest key of the group. Empty and null texts have
    fingerprint zero and are grouped like any other; a null key belongs to its
    group but never names it; repeated rows share a group. Other columns are not read.
    """
    return _grouped(docs, key, text, shingle_words, max_bits).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key, with all its columns.

    Rows are told apart by key and text: a key that several texts share stands for
    several documents, and only rows that repeat both key and text stay or go together.
    """
    groups = _grouped(docs, key, text, shingle_words, max_bits)
    stays = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("hash") == F.col("first.hash"))
    name, digest = free_name(docs, "gone_key"), free_name(docs, "gone_hash")
    # Once written, the keys' size is known: Spark broadcasts them if they are few, and no text is shuffled.
    gone = stored(groups.where(~stays).select(F.col("key").alias(name), F.col("hash").alias(digest)).distinct(), "near-copies")
    return docs.join(gone, docs[key].eqNullSafe(F.col(name)) & (F.xxhash64(docs[text]) == F.col(digest)), "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
