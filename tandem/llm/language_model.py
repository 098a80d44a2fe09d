"""Score documents with a bigram language model smoothed by deleted interpolation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import stored, utf8

# Documents are handled in blocks of about this many bytes of text, and n-grams in as many buckets.
BLOCK_BYTES = 6 << 20
# One training document in this many is kept from the counts to learn the weights.
DELETED = 10
END = b""  # no word is empty
# Texts whose tokens are scored at once.
SLICE_ROWS = 256


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """Tokens of a block's texts and the sorted hashes of its distinct words and word pairs.

    Each text ends with END, which also stands before the first word of the next.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        numbers = _Numbers({END: 0})
        get = numbers.__getitem__
        parts = [np.fromiter(map(get, (*t.as_py().lower().split(), END)), np.int64) for t in texts]
        self.sizes = np.array([len(p) for p in parts])
        self.tokens = np.concatenate(parts)
        words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        before = words[np.concatenate([[0], self.tokens[:-1]])]
        pairs = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[self.tokens]
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        pairs, pair_of = np.unique(pairs, return_inverse=True)
        both = np.concatenate([words, pairs]) >> np.uint64(8)
        order = np.argsort(both, kind="stable")
        self.hashes = both[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.word_at, self.pair_at = place[self.tokens], place[len(words) + pair_of]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each hash occurs in the chosen texts."""
        tokens = np.repeat(chosen, self.sizes)
        return sum(np.bincount(at[tokens], minlength=len(self.hashes)) for at in (self.word_at, self.pair_at))


def _planes(values: np.ndarray) -> bytes:
    """Sorted 56-bit numbers byte by byte, highest first: neighbours then compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 1:].T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    digits = np.frombuffer(planes, np.uint8).reshape(7, -1).T
    return np.ascontiguousarray(np.pad(digits, ((0, 0), (1, 0)))).view(">u8").ravel().astype(np.uint64)


def _pack(counts: np.ndarray) -> bytes:
    """Counts in a byte each; larger ones follow in 8 bytes."""
    large = counts[counts >= 255]
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + large.astype("<i8").tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=size)
    return counts


def _ask(buckets: int):
    """Send a block's hashes and their counts to the buckets that add them up.

    A bucket is a range of hashes. Only buckets that the block has hashes for get a row,
    so there are never more rows than distinct n-grams, however many blocks there are.
    """

    def ask(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        block, part = Block(table["text"]), np.array(table["part"])
        bucket_of = (block.hashes >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)
        used, starts = np.unique(bucket_of, return_index=True)
        counted, deleted = block.counts(part == 0), block.counts(part == 1)
        slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket_of)])]
        return pa.table({"block": pa.array([key[0].as_py()] * len(used), pa.int64()), "bucket": used.astype(np.int64),
                         "hashes": [_planes(block.hashes[s]) for s in slices],
                         "counted": [_pack(counted[s]) for s in slices], "deleted": [_pack(deleted[s]) for s in slices]})

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts and give every block those of its hashes."""
    hashes = [_values(h.as_py()) for h in table["hashes"]]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    out = {"block": table["block"], "bucket": table["bucket"], "size": pa.array([len(h) for h in hashes], pa.int64())}
    for name in ("counted", "deleted"):
        own = np.concatenate([_unpack(c.as_py(), len(h)) for c, h in zip(table[name], hashes)])
        total = np.bincount(at, weights=own, minlength=len(distinct)).astype(np.int64)  # exact below 2^53
        out[name] = [_pack(c) for c in np.split(total[at], ends)]
    return pa.table(out)


def _lists(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray | None = None) -> pa.Array:
    mask = None if chosen is None else pa.array(~chosen)
    if chosen is not None:
        values, sizes = values[np.repeat(chosen, sizes)], np.where(chosen, sizes, 0)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values, pa.int64()), mask=mask)


def _look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """For each token of a block's texts, how often it and its pair occur in the training texts."""
    block, deleted = Block(texts["text"]), np.array(texts["part"]) == 1
    answers = answers.sort_by("bucket")
    found = {name: np.concatenate([_unpack(c.as_py(), n.as_py()) for c, n in zip(answers[name], answers["size"])])
             for name in ("counted", "deleted")}
    total = found["counted"] + found["deleted"]
    return pa.table({
        "key": texts["key"], "part": texts["part"],
        "words": _lists(total[block.word_at], block.sizes), "pairs": _lists(total[block.pair_at], block.sizes),
        # What the model knew without the deleted texts, to learn the weights on them.
        "kept_words": _lists(found["counted"][block.word_at], block.sizes, deleted),
        "kept_pairs": _lists(found["counted"][block.pair_at], block.sizes, deleted)})


def _contexts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count of the token before each one; before the first stands END, the last token of every text."""
    before = np.concatenate([[0], words[:-1]])
    ends = np.cumsum(sizes)
    before[ends - sizes] = words[ends - 1]
    return before


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Contexts share weights by frequency: 0 for unseen ones, then one bucket for each power of two."""
    return np.frexp(contexts.astype(float))[1]


def _in_slices(run, *lists: pa.Array) -> pa.Array:
    """Apply a function to the rows of list columns in slices, so that its work arrays stay small."""
    cuts = range(0, max(len(lists[0]), 1), SLICE_ROWS)
    return pa.concat_arrays([run(*[column.slice(at, SLICE_ROWS) for column in lists]) for at in cuts])


BUCKETS = 64
_STEPS = 4  # steps for each factor of two when estimates are grouped to learn the weights


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def _cells(batches):
    """Group the tokens of deleted texts by bucket and by their two estimates, to a quarter of a power of two."""
    for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, len(whole), SLICE_ROWS)):
        words, sizes = _flat(batch.column("kept_words"))
        if not len(words):
            continue
        pairs, _ = _flat(batch.column("kept_pairs"))
        contexts = _contexts(words, sizes)
        with np.errstate(divide="ignore", invalid="ignore"):
            pair = np.where(pairs > 0, np.round(_STEPS * np.log2(pairs / contexts)), -999)
            word = np.where(words > 0, np.round(_STEPS * np.log2(words)), -999)
        cells, n = np.unique(np.column_stack([_bucket(contexts), pair, word]).astype(np.int64), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([*map(pa.array, cells.T), pa.array(n)], ["bucket", "pair", "word", "n"])


def learn_weights(cells: np.ndarray, counts: np.ndarray, tokens: int, vocabulary: int, rounds: int = 100) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each context bucket, by expectation-maximisation.

    cells: bucket, and the pair and word estimates as `_cells` groups them; counts: held-out tokens of each.
    Buckets without held-out tokens weigh the three alike.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket = cells[:, 0]
    estimates = np.column_stack([
        np.where(cells[:, 1] > -999, 2.0 ** (cells[:, 1] / _STEPS), 0),
        np.where(cells[:, 2] > -999, 2.0 ** (cells[:, 2] / _STEPS), 0) / max(tokens, 1),
        np.full(len(cells), 1 / (vocabulary + 1))])
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (counts / share.sum(axis=1))[:, None]
        sums = np.zeros((BUCKETS, 3))
        np.add.at(sums, bucket, share)
        seen = sums.sum(axis=1) > 0
        sums[seen] += [0, 0, 1e-3]  # an unknown word is never impossible
        weights[seen] = sums[seen] / sums[seen].sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Tokens are the words, A-Z lower-cased, and one end for each text. The probability of
    a token mixes its share after the token before, its share of all tokens and a uniform
    one. The mixture depends on how frequent the token before is; its weights are learned
    on one training text in ten, which is left out of the counts meanwhile.

    Returns key, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts alone) and score (by the model).
    A null text counts as empty and has the end only; a null `held_out` counts as false;
    rows may repeat. Other columns are not read. Without training texts, all scores are finite but say nothing.

    Every text is dealt to one of many blocks and every n-gram to one of many buckets.
    Blocks send the buckets their distinct n-grams once, and get back the counts.
    """
    rows = docs.select(F.col(key).alias("key"), utf8(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("out"))
    draw = F.xxhash64("key", "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    part = F.when(F.col("out"), 2).when(F.pmod(F.shiftright(draw, 32), F.lit(DELETED)) == 0, 1).otherwise(0)
    rows = rows.select("key", "text", part.cast("long").alias("part"), F.pmod(draw, F.lit(blocks)).alias("block"))
    asked = rows.groupBy("block").applyInArrow(
        _ask(blocks), "block long, bucket long, hashes binary, counted binary, deleted binary")
    answers = asked.groupBy("bucket").applyInArrow(
        _answer, "block long, bucket long, size long, counted binary, deleted binary")
    lists = ", ".join(f"{c} array<long>" for c in ("words", "pairs", "kept_words", "kept_pairs"))
    key_type = rows.schema["key"].dataType.simpleString()
    counts = stored(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _look_up, f"key {key_type}, part long, {lists}"), "ngram-counts")

    training = counts.where("part < 2").select("words", F.size("words").alias("n"), "part")
    sizes = training.groupBy("part").agg(F.sum("n")).collect()
    tokens, kept_tokens = sum(r[1] for r in sizes), sum(r[1] for r in sizes if r[0] == 0)

    @F.arrow_udf("double")
    def shares(word_lists: pa.Array) -> pa.Array:  # each distinct word adds up to 1 over all its occurrences
        def run(words: pa.Array) -> pa.Array:
            flat, n = _flat(words)
            return pa.array(np.add.reduceat(1 / flat, np.cumsum(n) - n) if len(n) else np.zeros(0))

        return _in_slices(run, word_lists)

    vocabulary = round(training.agg(F.sum(shares("words"))).first()[0] or 0)
    cells = counts.where("part = 1").select("kept_words", "kept_pairs").mapInArrow(
        _cells, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n"))
    cells = np.array([tuple(r) for r in cells.collect()], np.int64).reshape(-1, 4)
    weights = learn_weights(cells[:, :3], cells[:, 3], kept_tokens, vocabulary)

    def score_slice(word_lists: pa.Array, pair_lists: pa.Array) -> pa.Array:
        (words, n), (pairs, _) = _flat(word_lists), _flat(pair_lists)
        contexts = _contexts(words, n) if len(n) else words
        mix = weights[_bucket(contexts)]
        chance = mix[:, 0] * pairs / np.maximum(contexts, 1) + mix[:, 1] * words / max(tokens, 1) + mix[:, 2] / (vocabulary + 1)
        base = np.log10((words + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        starts = np.cumsum(n) - n
        sums = [np.add.reduceat(v, starts) if len(n) else v for v in ((words > 0).astype(np.int64), base, np.log10(chance))]
        return pa.StructArray.from_arrays([*map(pa.array, sums)], ["known", "base", "score"])

    @F.arrow_udf("struct<known: long, base: double, score: double>")
    def score(word_lists: pa.Array, pair_lists: pa.Array) -> pa.Array:
        return _in_slices(score_slice, word_lists, pair_lists)

    scored = counts.select("key", "part", F.size("words").cast("long").alias("n_tokens"), score("words", "pairs").alias("s"))
    return scored.select(F.col("key").alias(key), (F.col("part") == 2).alias("held_out"), "n_tokens",
                         F.col("s.known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                         F.col("s.base").alias("base_score"), F.col("s.score").alias("score"))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document of the corpus by a model of nine tenths of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
