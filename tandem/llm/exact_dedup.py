"""Exact duplicates: a Bloom filter of repeated hashes decides which few rows are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import BLANKS, free_name, stored

# Bits of the filter for each row. With 16, fewer than 2% of the unrepeated rows are shuffled needlessly.
ROW_BITS = 16
# Bits of the largest filter, 256 MB to broadcast. It serves some hundred million rows as well as smaller
# ones do; beyond, more unrepeated rows are shuffled. Results are the same with any size.
MAX_BITS = 1 << 31
HASHES = 2


def text_hash(text: str = "text") -> Column:
    """SHA-256 of a text with each run of blanks replaced by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " "), 256)


def filter_bits(rows: int) -> int:
    """Size of the filter for a number of rows, a power of two."""
    return min(MAX_BITS, 1 << max(15, (rows * ROW_BITS).bit_length()))


def _slots(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i), F.col(digest)), F.lit(bits)) + 1 for i in range(HASHES)]


def repeated_filter(hashes: DataFrame, digest: str, bits: int) -> DataFrame:
    """First pass: a Bloom filter of the hashes that may occur twice, as bitmaps of 4 KB (bucket, bits).

    Slots that only one row hits are left out. There are `bits` / 32768 bitmaps at most.
    """
    hits = hashes.select(F.explode(F.array(*_slots(digest, bits))).alias("slot")).groupBy("slot").count()
    return hits.where("count > 1").groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def with_possible_repeats(rows: DataFrame, digest: str, repeats: DataFrame, into: str, bits: int) -> DataFrame:
    """Second pass: flag the rows whose hash may occur twice, by looking it up in the broadcast filter."""
    flag = F.lit(True)
    for i, slot in enumerate(_slots(digest, bits)):
        bucket, bitmap = f"{into}_bucket{i}", f"{into}_bits{i}"
        own = F.broadcast(repeats.select(F.col("bucket").alias(bucket), F.col("bits").alias(bitmap)))
        rows = rows.join(own, F.bitmap_bucket_number(slot) == F.col(bucket), "left")
        at = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        flag = flag & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn(into, flag).drop(*[f"{into}_{x}{i}" for x in ("bucket", "bits") for i in range(HASHES)])


def duplicate_report(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int | None = None) -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256.

    Of equal texts the smallest key stays. Null and empty texts are equal. Rows that
    repeat a key and its text each have a line of the report and all count in group_size;
    a null key stays only if all keys of its group are null. Other columns are not read.
    `bits` is the size of the filter, by default that for the number of rows.
    """
    rows = stored(docs.select(F.col(key).alias("key"), text_hash(text).alias("sha")), "text-hashes")
    bits = bits or filter_bits(rows.count())
    rows = with_possible_repeats(rows, "sha", repeated_filter(rows, "sha", bits), "maybe", bits)
    single = rows.where(~F.col("maybe")).select("key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("size"), "sha")
    maybe = rows.where("maybe").groupBy("sha", "key").agg(F.count("*").alias("n"))
    groups = maybe.groupBy("sha").agg(F.min("key").alias("keep"), F.sum("n").alias("size"))
    repeated = maybe.join(groups, "sha").select(
        "key", "keep", "size", "sha", F.explode(F.array_repeat(F.lit(True), F.col("n").cast("int")))).drop("col")
    return single.union(repeated).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         bits: int | None = None) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the smallest key, with all its columns.

    Rows whose text is surely unique are passed on as they are; only the others are shuffled.
    """
    sha, flag = free_name(docs, "sha"), free_name(docs, "maybe")
    hashed = docs.withColumn(sha, text_hash(text))
    hashes = stored(hashed.select(sha), "text-hashes")
    bits = bits or filter_bits(hashes.count())
    repeats = stored(repeated_filter(hashes, sha, bits), "repeat-filter")
    flagged = with_possible_repeats(hashed, sha, repeats, flag, bits)
    maybe = flagged.where(flag)
    keep = maybe.groupBy(F.col(sha).alias(f"{sha}1")).agg(F.min(key).alias(f"{sha}2"))
    stay = maybe.join(keep, (F.col(sha) == F.col(f"{sha}1")) & F.col(key).eqNullSafe(F.col(f"{sha}2")), "left_semi")
    return flagged.where(~F.col(flag)).union(stay.dropDuplicates([sha])).select(*docs.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of the corpus stays for each text, and how often the text occurs."""
    return duplicate_report(spark.read.parquet(f"{root}/documents.parquet"))
