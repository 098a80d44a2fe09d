"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import numbered, stored, word_count

# Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix as a multiple of all words; no source or document is taken more often than MAX_REPEATS.
TOTAL = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    sizes: (source, size) in any number of rows. `total` times all words are shared by
    weight. A source gives `max_repeats` times its size at most; what is above goes to the
    others by weight, until none is above. Sources without words get 0. Null is a source, the last.
    """
    if not 0 <= total <= max_repeats:
        raise ValueError("total must lie between 0 and max_repeats")
    sums = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    ranked = numbered(sums.withColumn("last", F.col("source").isNull()), "last", "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight")), "source-weights")
    most = F.col("source_size") * max_repeats
    want = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total
    level, full = 0.0, -1
    while True:  # a higher level fills more sources, which raises the level for the rest
        below = F.col("weight") * level < most
        row = ranked.agg(F.sum(F.when(~below, most)), F.sum(F.when(below, F.col("weight"))), F.sum((~below).cast("int"))).first()
        if row[2] == full or not row[1]:
            break
        level, full = (want - (row[0] or 0)) / row[1], row[2]
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(float(level)), most.cast("double")).alias("target"))


def with_copies(rows: DataFrame, source: str, size: str, key: str, seed: int = 0, **shares) -> DataFrame:
    """Add source_size, target and copies, how often each row is taken, to rows with the given columns.

    Within a source, every document expects target / source_size copies. The running sum of
    these, started at one random offset, crosses as many whole numbers at each document as
    it is taken. Documents are summed in order of size, so the words taken follow the target
    closely. The offset depends on the seed and the source alone: reruns agree.
    """
    targets = stored(source_targets(rows.select(F.col(source).alias("source"), F.col(size).alias("size")), **shares), "targets")
    draw = "_draw"
    placed = numbered(rows.withColumn(draw, F.xxhash64(F.lit(seed), F.col(key))), source, size, draw, key, into="_position")
    starts = placed.groupBy(F.col(source).alias("source")).agg(F.min("_position").alias("_start"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.alias("t").join(starts.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.source").alias("_source"), "source_size", "target", "_start",
        rate.alias("_rate"), F.xxhash64(F.lit(seed), F.coalesce("t.source", F.lit(""))).alias("_hash"))
    place = F.col("_position") - F.col("_start")
    offset = F.pmod(F.col("_hash"), F.lit(1 << 20)) / (1 << 20)

    def crossed(n: Column) -> Column:
        return F.floor(n * F.col("_rate") + offset)

    return placed.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "copies", crossed(place + 1) - crossed(place)).drop(draw, "_position", "_start", "_source", "_rate", "_hash")


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: documents with all their columns, each as many times as it is taken."""
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("_from"), word_count(text).alias("_size"),
                      F.col(key).alias("_key"))
    taken = with_copies(row, "_from", "_size", "_key", **options)
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return taken.where("copies > 0").select("row", times).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document of the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    return with_copies(sizes, "source", "size", "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
