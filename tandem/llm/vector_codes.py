"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned by k-means in whole numbers, so results are exact and the
same on any cluster. Parts of vectors are put in the order of a Hilbert curve and packed
into flat blocks. Neighbours on the curve are close in space, so a block's bounding
box rules out most entries for all of its points at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import stored
from tandem.sources.storage import written_once

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# A component x is kept as floor(SCALE * x).
SCALE = 1024
BLOCK_POINTS = 256
# Up to this size of scaled components, squared distances fit 64 bits for parts of 4,096 components.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows with a usable vector: (row, key, label, v), v scaled to whole numbers.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    too_large = F.exists("v", lambda x: F.abs(x) > LARGEST)
    rows = vectors.where(F.col(vector).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(label).alias("label"), scaled.alias("v"))
    checked = F.when(too_large, F.raise_error(F.lit(f"a scaled vector component exceeds {LARGEST}"))).otherwise(F.col("v"))
    return rows.withColumn("v", checked)


# --- Hilbert order -----------------------------------------------------------

def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (n, d) on the Hilbert curve over 2**bits cells a side, by Skilling's transform.

    bits * d must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(axis & q, q - 1, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> b & 1)
    return index


def _curve(codebook: np.ndarray):
    """Function from points to their place on the curve; cells are cut at quantiles of the codebook's entries."""
    axes = min(codebook.shape[1], 63)
    if not axes:
        return lambda points: np.zeros(len(points), np.int64)
    bits = max(1, min(4, 63 // axes))
    cuts = np.quantile(codebook[:, :axes], np.arange(1, 1 << bits) / (1 << bits), axis=0)

    def place(points: np.ndarray) -> np.ndarray:
        return hilbert_index(np.column_stack([np.searchsorted(cuts[:, i], points[:, i]) for i in range(axes)]), bits)

    return place


def _parts(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut vectors into parts: (part, place, row, point)."""
    parts, _, size = codebooks.shape
    curves = [_curve(book) for book in codebooks]
    for batch in batches:
        if not len(batch):
            continue
        rows, vectors = batch.column("row"), batch.column("v")
        if set(vectors.value_lengths().unique().to_pylist()) != {parts * size}:
            raise ValueError(f"all vectors must have {parts * size} components")
        values = vectors.flatten().to_numpy().reshape(len(batch), parts, size)
        for part in range(parts):
            points = np.ascontiguousarray(values[:, part].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), part, np.int32)), pa.array(curves[part](points)), rows,
                 pa.array([p.tobytes() for p in points], pa.binary())], ["part", "place", "row", "point"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted points into flat blocks with the box around them and their sums."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for first, end in zip(starts, np.r_[starts[1:], len(part)]):
            blocks = []
            for at in range(first, end, BLOCK_POINTS):
                own = batch.slice(at, min(BLOCK_POINTS, end - at))
                flat = b"".join(own.column("point").to_pylist())
                points = np.frombuffer(flat, np.int32).reshape(len(own), -1).astype(np.int64)
                box = (f(axis=0).tobytes() for f in (points.min, points.max, points.sum))
                blocks.append((int(part[first]), own.column("row").to_numpy().tobytes(), flat, *box))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*blocks), [pa.int32()] + [pa.binary()] * 5)],
                ["part", "rows", "points", "low", "high", "sums"])


# --- nearest entries ---------------------------------------------------------

def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Indexes of the entries that can be nearest to some point between low and high, ascending.

    An entry is ruled out if even the box's nearest corner is further from it than the furthest one is from another.
    """
    nearest = np.maximum(np.maximum(low - book, book - high), 0)
    furthest = np.maximum(abs(book - low), abs(book - high))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (furthest ** 2).sum(axis=1).min())


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each point, ties to the lower one, and the squared distance, in whole numbers."""
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * (points @ book.T) + (book ** 2).sum(axis=1)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(points)), index]


def _read_blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """Each block's part, rows, points and sums, with its shortlist of entries."""
    for batch in batches:
        for block in batch.to_pylist():
            low, high, sums = (np.frombuffer(block[c], np.int64) for c in ("low", "high", "sums"))
            rows = np.frombuffer(block["rows"], np.int64)
            points = np.frombuffer(block["points"], np.int32).reshape(len(rows), -1).astype(np.int64)
            yield block["part"], rows, points, sums, shortlist(low, high, codebooks[block["part"]])


def _sum_entries(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the points nearest to each entry: (part, entry, axis, n, total)."""
    totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
    for part, rows, points, sums, near in _read_blocks(batches, codebooks):
        if len(near) == 1:  # the block belongs to one entry as a whole
            totals[part, near[0]] += sums
            counts[part, near[0]] += len(rows)
            continue
        entry = near[nearest_entries(points, codebooks[part][near])[0]]
        np.add.at(totals[part], entry, points)
        counts[part] += np.bincount(entry, minlength=codebooks.shape[1])
    part, entry = np.nonzero(counts)
    size = codebooks.shape[2]
    columns = [np.repeat(part, size), np.repeat(entry, size), np.tile(np.arange(size), len(part)),
               np.repeat(counts[part, entry], size), totals[part, entry].ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "axis", "n", "total"])


def _assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Nearest entry of each point: (row, code, error); the code is the index at its part's place."""
    for part, rows, points, _, near in _read_blocks(batches, codebooks):
        index, error = nearest_entries(points, codebooks[part][near])
        code = near[index].astype(np.int64) << 8 * (len(codebooks) - 1 - part)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(code), pa.array(error)], ["row", "code", "error"])


def first_codebooks(whole: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest keys: (part, entry, component). Null keys come last."""
    first = whole.orderBy(F.col("key").asc_nulls_last(), "row").limit(entries).select("v").collect()
    sizes = {len(r.v) for r in first}
    if len(sizes) > 1 or any(n % parts for n in sizes):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    vectors = np.array([r.v for r in first], np.int64).reshape(len(first), parts, max(sizes, default=0) // parts)
    return vectors.transpose(1, 0, 2)


def learned_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after some rounds of moving each entry to the floored mean of the points nearest to it.

    Only sums by entry and component reach the driver, as many numbers as the codebooks hold.
    """
    for _ in range(rounds):
        now = codebooks
        sums = blocks.mapInArrow(lambda b: _sum_entries(b, now), "part long, entry long, axis long, n long, total long")
        codebooks = now.copy()
        for r in sums.groupBy("part", "entry", "axis").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            codebooks[r.part, r.entry, r.axis] = r.total // r.n
    return codebooks


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, (key, label, code, error), and the codebooks (part, entry, component).

    The code has two hexadecimal digits a part, the error is the squared distance to the
    entries named. Repeated rows get a code each. Without usable vectors there are no rows and
    no entries. Other columns are not read. Vectors must have one length, a multiple of `parts`.
    """
    if not (1 <= entries <= 256 and 1 <= parts <= 7):
        raise ValueError("codes hold up to 7 parts of up to 256 entries")
    spark = vectors.sparkSession
    with written_once(whole_vectors(vectors, key, vector, label), "whole-vectors") as path:
        whole = spark.read.schema("row long, v array<bigint>").parquet(path)
        names = spark.read.parquet(path).drop("v")
        start = first_codebooks(spark.read.parquet(path), parts, entries)
        cut = whole.mapInArrow(lambda b: _parts(b, start), "part int, place long, row long, point binary")
        order = ("part", "place", "row")
        blocks = cut.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _blocks, "part int, rows binary, points binary, low binary, high binary, sums binary")
        with written_once(blocks, "vector-blocks") as packed:
            blocks = spark.read.schema(blocks.schema).parquet(packed)
            codebooks = learned_codebooks(blocks, start, rounds)
            codes = blocks.mapInArrow(lambda b: _assign(b, codebooks), "row long, code long, error long")
            coded = codes.groupBy("row").agg(F.sum("code").alias("code"), F.sum("error").alias("error"))
            text = F.lower(F.lpad(F.hex("code"), 2 * parts, "0"))
            found = stored(names.join(coded, "row").select("key", "label", text.alias("code"), "error"), "vector-codes")
    return found.withColumnsRenamed({"key": key, "label": label}), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of the corpus's embeddings, with the summed error of each label."""
    found, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    by_label = found.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
