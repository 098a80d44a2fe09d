"""SentencePiece encoding by best total piece score, with giant documents segmented in parallel."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import free_name, stored
from tandem.llm.word_cache import WordCache

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Characters of a chunk. Longer documents are cut into chunks that separate tasks segment.
CHUNK = 1 << 15
NEVER = -np.inf
# Places that are added to each piece's own before its share is estimated.
SHIFT = 100
# Distinct parts of texts that a Python worker remembers, some 75 MB.
REMEMBERED = 200_000


def log_shares(scores: list[float]) -> list[float]:
    """Logarithms of how often pieces occur, from the scores of a model.

    Models made by merging pairs score each piece by its place in the order of merges, in whole
    numbers. Pieces merged earlier are more frequent, about as the inverse of their place (Zipf's
    law with Mandelbrot's shift). Other models give logarithms already. Values are rounded to
    multiples of 2**-20, so that sums are exact in any order.
    """
    if all(s == int(s) and s <= 0 for s in scores):
        scores = [-log(SHIFT - s) for s in scores]
    return [round(s * 2**20) / 2**20 for s in scores]


class Pieces:
    """Pieces of a model, and the best segmentation of short strings with them."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.text = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = [i for i, _ in enumerate(self.text)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in range(len(self.text)) if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        scores = log_shares([model.get_score(i) for i in plain])
        self.unknown_score = min(scores) - 10
        self.longest = max(len(self.text[i]) for i in plain)
        self.id = {self.text[i]: i for i in plain}
        # Scores of the pieces and, as -inf, of all beginnings of pieces: a search ends as soon as no piece goes on.
        self.score = {self.text[i][:n]: NEVER for i in plain for n in range(1, len(self.text[i]))}
        self.score |= {self.text[i]: s for i, s in zip(plain, scores)}
        self.atoms = self._atoms()
        self.raw = [bytes([int(t[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else
                    t.replace(SPACE, " ").encode() for i, t in enumerate(self.text)]

    def _atoms(self) -> re.Pattern:
        """Parts between which no piece reaches, so that each can be segmented by itself.

        A part is a run of marks and a run of letters after it, with the spaces before.
        Marks are characters that never follow a letter or digit in a piece. Characters
        that only occur as a piece of their own are parts too.
        """
        pairs = {p[i:i + 2] for p in self.id for i in range(len(p) - 1)}
        joined = {c for pair in pairs for c in pair} - {SPACE}
        if any(a != SPACE and b == SPACE for a, b in pairs):  # spaces inside pieces: only lone characters part them
            return re.compile(f"[{''.join(map(re.escape, sorted(joined)))}{SPACE}]+|.", re.DOTALL)
        letters = {c for c in joined if c.isalpha() or c.isdecimal()}
        while more := {b for a, b in pairs if a in letters and b not in letters}:
            letters |= more
        letter, mark = ("".join(map(re.escape, sorted(x))) or SPACE for x in (letters, joined - letters))
        return re.compile(f"{SPACE}*[{mark}]*[{letter}]+|{SPACE}*[{mark}]+|{SPACE}+|.", re.DOTALL)

    def forward(self, text: str, reach: int | None = None) -> tuple[list[float], list[int]]:
        """Best score up to each position of `text`, and where the last piece there starts.

        Pieces start before `reach`, by default anywhere. Of equal scores the longest last piece stays.
        """
        size = len(text)
        best, last = [NEVER] * (size + 1), [0] * (size + 1)
        best[0] = 0.0
        get, longest, unknown = self.score.get, self.longest, self.unknown_score
        for start in range(size if reach is None else reach):
            base = best[start]
            score = get(text[start], NEVER)
            total = base + (unknown if score == NEVER else score)
            if total > best[start + 1]:
                best[start + 1], last[start + 1] = total, start
            for end in range(start + 2, min(size, start + longest) + 1):
                score = get(text[start:end])
                if score is None:
                    break
                total = base + score
                if total > best[end]:
                    best[end], last[end] = total, start
        return best, last

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation; characters without a piece become their UTF-8 bytes."""
        _, last = self.forward(text)
        ids, end = [], len(text)
        while end:
            start = last[end]
            piece = self.id.get(text[start:end])
            if piece is None:
                ids.extend(self.bytes.get(b, self.unknown_id) for b in reversed(text[start:end].encode("utf-8", "replace")))
            else:
                ids.append(piece)
            end = start
        return ids[::-1]

    def cache(self) -> WordCache:
        return WordCache(lambda atoms: [self.segment(a) for a in atoms], np.int32, REMEMBERED)

    def decode(self, ids: list[int]) -> str:
        """Text of a document's ids, without the space put before it."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def loaded(model_file: str) -> tuple[Pieces, WordCache]:
    """A model's pieces and segmented parts; a Python worker keeps them for its next tasks."""
    pieces = Pieces(model_file)
    return pieces, pieces.cache()


def normal(text: str) -> str:
    """A text as the pieces see it: a space before it, and all spaces visible."""
    return (" " + text).replace(" ", SPACE) if text else ""


# --- giant documents ----------------------------------------------------------
# A piece may reach over the end of a chunk, by `longest` - 1 characters at most. How
# far it does is the state between two chunks. A chunk's transfer matrix holds, for each
# state before and after it, the best score of the pieces that start in it.

def transfer(pieces: Pieces, text: str, size: int) -> np.ndarray:
    """Transfer matrix of a chunk of `size` characters; `text` goes on with the next ones, if any."""
    states = pieces.longest
    matrix = np.full((states, states), NEVER)
    cuts = [m.end() for m in pieces.atoms.finditer(text)]
    first = next((c for c in cuts if states <= c <= size), None)
    if first is None:
        for i in range(min(states, size + 1)):  # at `size`, the piece before ended the text
            row = pieces.forward(text[i:], size - i)[0][size - i:][:states]
            matrix[i, :len(row)] = row
        return matrix
    # From the first cut on, all segmentations agree but for how they leave the chunk.
    middle = max(c for c in cuts if c <= size)
    heads = np.array([pieces.forward(text[i:first])[0][-1] for i in range(states)])
    atoms = pieces.atoms.findall(text, first, middle)
    score: dict[str, float] = {a: pieces.forward(a)[0][-1] for a in set(atoms)}
    tail = np.full(states, NEVER)
    ends = pieces.forward(text[middle:], size - middle)[0][size - middle:][:states]
    tail[:len(ends)] = ends
    return heads[:, None] + sum(score[a] for a in atoms) + tail


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: the transfer matrix of two neighbouring chunks together. It is associative."""
    return (left[:, :, None] + right[None]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """States before each chunk and after the last on the best way through all of them.

    Neighbours are combined pairwise, level by level. From the top down, the best
    state in the middle of each pair then follows from the states at its ends.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combined(*below[i:i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    states = [0, 0]  # the text starts and ends at piece boundaries
    for below in reversed(levels[:-1]):
        inner = []
        for i in range(0, len(below), 2):
            inner.append(states[i // 2])
            if i + 1 < len(below):
                inner.append(int((below[i][states[i // 2]] + below[i + 1][:, states[i // 2 + 1]]).argmax()))
        states = [*inner, states[-1]]
    return states


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def _short(model_file: str, text: Column) -> Column:
    """Struct of a text's `ids` and whether they decode to it again (`same`), both from one Python worker."""

    @F.arrow_udf("ids array<int>, same boolean")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, cache = loaded(model_file)
        for batch in texts:
            ids, same = [], []
            for value in batch:
                plain = value.as_py()
                ids.append(cache.ids_of(pieces.atoms.findall(normal(plain))))
                same.append(pieces.decode(ids[-1].tolist()) == plain)
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(same, pa.bool_())], ["ids", "same"])

    return encode(text)


def _giant(docs: DataFrame, model_file: str, text: str, chunk: int) -> DataFrame:
    """(row, ids) of documents with a `row` number, segmented chunk by chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = loaded(model_file)
        for batch in batches:
            for row, value in zip(batch.column("row").to_pylist(), batch.column("text")):
                full = normal(value.as_py())
                for at in range(0, len(full), chunk):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "at": at // chunk, "size": min(chunk, len(full) - at), "part": full[at:at + chunk + pieces.longest]}])

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = loaded(model_file)
        for batch in batches:
            for r in batch.to_pylist():
                part = r["part"][:r["size"] + pieces.longest - 1]
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "at": r["at"],
                                                   "matrix": transfer(pieces, part, r["size"]).tobytes()}])

    def states(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["at"])
        size = round((len(rows[0]["matrix"]) // 8) ** 0.5)
        found = boundary_states([np.frombuffer(r["matrix"]).reshape(size, size) for r in rows])
        return pa.table({"row": [r["row"] for r in rows], "at": [r["at"] for r in rows],
                         "enters": pa.array(found[:-1], pa.int32()), "leaves": pa.array(found[1:], pa.int32())})

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, cache = loaded(model_file)
        for batch in batches:
            for r in batch.to_pylist():
                own = r["part"][r["enters"]:r["size"] + r["leaves"]]
                yield pa.RecordBatch.from_arrays([pa.array([r["row"]]), pa.array([r["at"]]),
                                                  _lists([cache.ids_of(pieces.atoms.findall(own))])], ["row", "at", "ids"])

    chunks = docs.select("row", F.col(text).alias("text")).mapInArrow(cut, "row long, at long, size long, part string")
    chunks = stored(chunks.repartition("row", "at"), "text-chunks")
    ways = chunks.mapInArrow(matrices, "row long, at long, matrix binary").groupBy("row").applyInArrow(
        states, "row long, at long, enters int, leaves int")
    done = chunks.join(ways, ["row", "at"]).mapInArrow(segments, "row long, at long, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("at", "ids")))  # the parts of one document
    return done.groupBy("row").agg(F.flatten(parts["ids"]).alias("ids"))


def encode(docs: DataFrame, model_file: str, text: str = "text", into: str = "ids", chunk: int = CHUNK,
           round_trip: str = "round_trip") -> DataFrame:
    """Add the piece ids of each text as array<int>, and whether they decode to the text again (`round_trip`).

    Of all ways to write a text in pieces, the one with the highest sum of scores is
    taken; characters without a piece become bytes. Null and empty texts give an empty
    array. Rows may repeat. Columns with the names of the new ones are replaced.
    `model_file` is a path that all executors reach.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    long = F.length(plain) > chunk
    row = free_name(docs, "row")
    found = f"{row}_found"
    rest = docs.where(~long).withColumn(found, _short(model_file, plain))
    giants = stored(docs.where(long).withColumn(row, F.monotonically_increasing_id()), "giant-texts")
    numbered = giants.select(F.col(row).alias("row"), text)
    ids = _giant(numbered, model_file, text, chunk).select(F.col("row").alias(row), F.col("ids").alias(f"{row}_ids"))
    same = decode(f"{row}_ids", model_file) == F.col(text)
    giants = giants.join(ids, row).withColumn(found, F.struct(F.col(f"{row}_ids").alias("ids"), same.alias("same")))
    return rest.unionByName(giants.drop(row, f"{row}_ids")).withColumns(
        {into: F.col(found)["ids"], round_trip: F.col(found)["same"]}).drop(found)


def decode(ids: str, model_file: str) -> Column:
    """Text of a column of piece ids; null gives an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, _ = loaded(model_file)
        for batch in batches:
            yield pa.array([pieces.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in batch], pa.string())

    return run(F.col(ids))


def corpus_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document of the corpus, and whether they decode to its text again."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode(docs, model_file).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")
