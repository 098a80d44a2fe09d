"""Token-id files: documents' ids one after the other, with Elias-Fano coded boundaries.

A file holds the ids of consecutive documents, then three short sections and a footer:

    ids        unsigned 16- or 32-bit integers, little-endian, of all documents
    bounds     Elias-Fano code of the number of ids before each document, and of all ids
    keys       Elias-Fano code of the documents' keys, less the smallest
    footer     JSON (counts, widths, offsets), its length in 4 bytes, and the mark TOKIDS01

A document's ids are found by two select operations, without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.llm.common import stored, utf8
from tandem.llm.word_cache import WordCache
from tandem.session import checkpoint_dir

MARK = b"TOKIDS01"
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
_SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of integers in about 2 + log2(largest / count) bits each.

    The low bits of all values are stored as they are. The high bits are a bit vector
    with a one at (high part + index) for each value, so value i follows from the
    position of one number i, which `select` finds from a sample of positions.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.count, self.low_bits = count, low_bits
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)[_SAMPLE - 1::_SAMPLE]])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(at[-1]) + 1 if count else 0, np.uint8)
        bits[at] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes())

    def select(self, index: int) -> int:
        """Position of one number `index` in the high bits."""
        block = int(np.searchsorted(self.ones, index, side="right")) - 1
        part = np.unpackbits(self.high[block * _SAMPLE:(block + 1) * _SAMPLE], bitorder="little")
        return block * _SAMPLE * 8 + int(np.flatnonzero(part)[index - self.ones[block]])

    def __getitem__(self, index: int) -> int:
        start = index * self.low_bits
        part = self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes()
        low = (int.from_bytes(part, "little") >> (start % 8)) & ((1 << self.low_bits) - 1)
        return (self.select(index) - index) << self.low_bits | low

    def all(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = bits.astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return high.astype(np.uint64) << np.uint64(self.low_bits) | low.reshape(-1).astype(np.uint64)


class TokenFileWriter:
    """Writes one file; memory grows with the number of documents, not with their ids."""

    def __init__(self, sink: pa.NativeFile, dtype: str) -> None:
        self.sink, self.dtype, self.keys, self.sizes = sink, dtype, [], []

    def add(self, keys: list[int | None], sizes: list[int], ids: np.ndarray) -> None:
        """Add documents: their keys, the number of ids of each, and all their ids."""
        self.sink.write(ids.astype(self.dtype).tobytes())
        self.keys += keys
        self.sizes += sizes

    def finish(self) -> None:
        known = [k for k in self.keys if k is not None]
        about = {"dtype": self.dtype, "nulls": len(self.keys) - len(known), "first_key": known[0] if known else 0,
                 "documents": len(self.sizes), "ids": sum(self.sizes)}
        for name, values in (("bounds", np.cumsum([0, *self.sizes])), ("keys", [k - about["first_key"] for k in known])):
            code = EliasFano.of(np.array(values, np.uint64))
            about[name] = [code.count, code.low_bits, len(code.low), len(code.high)]
            self.sink.write(code.low.tobytes() + code.high.tobytes())
        footer = json.dumps(about).encode()
        self.sink.write(footer + len(footer).to_bytes(4, "little") + MARK)


class TokenFile:
    """Reads a file at random; only boundaries and keys are held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        end = source.read_at(12, size - 12)
        if end[4:] != MARK:
            raise ValueError("not a token-id file")
        length = int.from_bytes(end[:4], "little")
        self.about = about = json.loads(source.read_at(length, size - 12 - length))
        self.dtype = np.dtype(about["dtype"])
        at = about["ids"] * self.dtype.itemsize
        for name in ("bounds", "keys"):
            count, low_bits, low, high = about[name]
            setattr(self, name, EliasFano(count, low_bits, source.read_at(low, at), source.read_at(high, at + low)))
            at += low + high

    def __len__(self) -> int:
        return self.about["documents"]

    def key(self, index: int) -> int | None:
        nulls = self.about["nulls"]
        return None if index < nulls else self.keys[index - nulls] + self.about["first_key"]

    def ids(self, index: int) -> np.ndarray:
        """The ids of one document."""
        start, end = self.bounds[index], self.bounds[index + 1]
        return self.between(start, end)

    def between(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.source.read_at((end - start) * width, start * width), self.dtype)


# A comma or full stop after a letter or digit, at the end of a word: the tokenizer never merges it
# with what is before, so it is looked up as a word of its own.
_STOPS = r"([0-9A-Za-z])([.,])([\x20\x09-\x0D]|\z)"
_CHUNK = 4 << 20  # bytes of text whose words are looked up at once


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text, given as UTF-8 bytes, with their last commas and full stops apart.

    White space at either end of a text gives an empty word, which has no ids.
    """
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _STOPS, r"\1 \2\3").view(pa.string()))


def chunks(batch: pa.RecordBatch, size: int = _CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass a multiple of `size` bytes."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1), len(batch)]
    for first, last in pairwise(cuts):
        yield batch.slice(first, last - first)


def text_ids(cache: WordCache, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, each with the end id behind it, and their number in each text."""
    words = words_of(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    ids, ends = cache.ids_and_ends(distinct, coded.indices.to_numpy())
    bounds = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))]
    return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> tuple[WordCache, str]:
    """An encoder of words as UTF-8 bytes, and the width of its ids.

    The tokenizer drops white space and never merges across it, so a text's ids are those
    of its words. A Python worker keeps the encoder, and what it has learned, for its next tasks.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[bytes]) -> list[list[int]]:
        found = []
        for some in batched(words, 1000):  # one call for many words takes less than a call for each
            line = b" ".join(some).decode("utf-8", "replace")
            spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == ord(" "))
            coded = tokenizer.encode(line, add_special_tokens=False)
            ids, places = coded.ids, [first for first, _ in coded.offsets]
            found += [ids[a:b] for a, b in pairwise([0, *np.searchsorted(places, spaces).tolist(), len(ids)])]
        return found

    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    return WordCache(encode, np.dtype(dtype).type), dtype


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Write the token ids of all documents to files in `folder`, in ascending order of key.

    Returns one row per file: part, path, documents, ids. Files are numbered in key
    order. `folder` is a URI or path that all executors reach. A null text gives the end
    id alone; null keys come first; rows that repeat a key are all written. A task writes
    under a name of its own and renames the file when complete, so a repeated task does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        cache, dtype = word_encoder(tokenizer_file)
        own = f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as sink:
            out = TokenFileWriter(sink, dtype)
            for batch in batches:
                for chunk in chunks(batch):
                    ids, sizes = text_ids(cache, chunk.column("text"), end_id)
                    out.add(chunk.column("key").to_pylist(), sizes.tolist(), ids)
            out.finish()
        path = f"{root}/part-{part:06d}.tok"
        store.move(own, path)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": len(out.sizes), "ids": sum(out.sizes)}])

    rows = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"), F.xxhash64(text).alias("tie"))
    files = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").drop("tie").mapInArrow(
        write, "part long, path string, documents long, ids long")
    return stored(files, "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: key, start (ids of all documents before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as source:
                    file = TokenFile(source)
                    bounds = file.bounds.all().astype(np.int64)
                    keys = [None] * file.about["nulls"] + [int(k) + file.about["first_key"] for k in file.keys.all()]
                    for at in range(0, len(file), 1000):  # a thousand documents are read at once
                        ends = bounds[at:at + 1001]
                        ids = file.between(int(ends[0]), int(ends[-1])).astype("<u4")
                        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0])]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys[at:at + 1000], pa.int64()), pa.array(ends[:-1] + row["before"]),
                            pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    placed = files.withColumn("before", before)  # one row per file
    return placed.repartition("part").mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and list every document as read back from them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex[:12]}"
    files = write_token_files(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(files, folder).withColumnRenamed("key", "doc_id")
