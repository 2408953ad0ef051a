"""Token ids of documents as ORC files, and what can be read back from them.

Rows are sorted by document id over all files.  ORC keeps the id lists in stripes with
integer run-length encoding, a row index every few thousand rows and a Bloom filter on the
document id, so a reader takes stripes in parallel, skips those outside an id range, and
finds single documents without reading the others.

Tokenizers spend most of their time on words that they have seen before.  Each worker
therefore keeps the token ids of the words that it has met, up to a fixed number, and asks
the tokenizer only for new ones.  This is exact for tokenizers that never join characters
across white space and fold case; texts with the opening of a special token are encoded
whole.

Defined cases: null and empty texts consist of the end token alone; rows with equal ids
stay side by side, ordered by their token ids; an empty table gives an empty folder and an
empty result.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.words import SPACE, Block, blocks, split_words
from pitlane.session import run_dir, staged

END_ID = 1
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# Byte-level tokenizers write each byte of a word as one visible character.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
_workers: dict[int, WordTokens] = {}


class WordTokens:
    """Token ids by word hash: an open-addressing table over one growing id array."""

    def __init__(self, tokenizer_json: str, capacity: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.capacity = capacity
        self.clear()

    def clear(self) -> None:
        self.size = self.used = 0
        self.slots = np.full(4 * self.capacity, -1, dtype=np.int32)
        self.hashes = np.zeros(self.capacity, dtype=np.uint64)
        self.starts = np.zeros(self.capacity + 1, dtype=np.int64)
        self.ids = np.zeros(self.capacity, dtype=np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry number of each hash, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        todo = np.arange(len(hashes))
        mask = np.uint64(len(self.slots) - 1)
        place = (hashes & mask).astype(np.int64)
        while len(todo):
            entry = self.slots[place]
            hit = (entry >= 0) & (self.hashes[entry] == hashes[todo])
            found[todo[hit]] = entry[hit]
            more = (entry >= 0) & ~hit
            todo, place = todo[more], (place[more] + 1) & int(mask)
        return found

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words and enter them under their hashes."""
        plain, lists = self.tokenizer.model, []
        for word in words:
            if word.isalpha() and "\u03a3" not in word:    # one piece, whatever its letters
                piece = unicodedata.normalize("NFC", word).lower().encode()
                lists.append([t.id for t in plain.tokenize(
                    piece.decode("latin-1").translate(_BYTE_CHARS))])
            else:
                lists.append(self.encode(word))
        ids = np.fromiter(chain.from_iterable(lists), dtype=np.int32)
        ends = self.used + np.cumsum([len(x) for x in lists])
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), dtype=np.int32)])
        self.ids[self.used:self.used + len(ids)] = ids
        entries = np.arange(self.size, self.size + len(words))
        self.hashes[entries] = hashes
        self.starts[entries + 1] = ends
        self.size, self.used = self.size + len(words), self.used + len(ids)
        mask = len(self.slots) - 1
        place = (hashes & np.uint64(mask)).astype(np.int64)
        while len(entries):
            free = self.slots[place] < 0
            self.slots[place[free]] = entries[free]       # of several at one place, one stays
            left = self.slots[place] != entries
            entries, place = entries[left], (place[left] + 1) & mask

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _punctuation_cuts(block: Block) -> np.ndarray:
    """Positions of a comma or full stop that ends a word after an ASCII letter."""
    at = np.flatnonzero((block.data == 44) | (block.data == 46))
    at = at[at > 0]
    at = at[_LETTER[block.data[at - 1]]]
    ends = np.zeros(len(block.data) + 1, dtype=bool)
    ends[block.offsets] = True
    return at[ends[at + 1] | SPACE[block.data[np.minimum(at + 1, len(block.data) - 1)]]]


def encode_block(block: Block, known: WordTokens, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows, each closed by ``end_id``, and the number of ids per row."""
    w = split_words(block, cuts=_punctuation_cuts(block))
    entry = known.find(w.hashes)
    missing = np.flatnonzero(entry < 0)
    if len(missing):
        hashes, first = np.unique(w.hashes[missing], return_index=True)
        if known.size + len(hashes) > known.capacity:
            known.clear()
            hashes, first = np.unique(w.hashes, return_index=True)
            missing = np.arange(len(w.hashes))
            if len(hashes) > known.capacity:
                known.capacity = 1 << int(len(hashes)).bit_length()
                known.clear()
        data = block.data.tobytes()
        at = missing[first]
        known.add(hashes, [data[a:b].decode() for a, b in zip(w.starts[at], w.ends[at])])
        entry = known.find(w.hashes)
    sizes = known.starts[entry + 1] - known.starts[entry]
    before = np.concatenate([[0], np.cumsum(sizes)])
    ids = known.ids[np.repeat(known.starts[entry] - before[:-1], sizes) + np.arange(before[-1])]
    rows = before[w.bounds]
    marks = np.flatnonzero((block.data[:-1] == 60) & (block.data[1:] == 124))
    if len(marks):
        parts = np.split(ids, rows[1:-1])
        for row in np.unique(np.searchsorted(block.offsets, marks, side="right") - 1):
            text = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().decode()
            parts[row] = np.array(known.encode(text), dtype=np.int32)
        ids, rows = np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])
    return np.insert(ids, rows[1:], end_id), np.diff(rows) + 1


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_json: str, key: str = "doc_id",
                      text: str = "text", *, end_id: int = END_ID,
                      stripe_bytes: int = 16 << 20, index_rows: int = 5000) -> None:
    """Write (key, n_tokens, ids) as ORC files in ascending key order to a new folder."""
    name = hash(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _workers:
            _workers[name] = WordTokens(tokenizer_json)
        for batch in batches:
            for block in blocks(batch.column(1)):       # small batches keep workers small
                ids, sizes = encode_block(block, _workers[name], end_id)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     pa.array(sizes.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    [key, "n_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
     .mapInArrow(encode, f"`{key}` {kind}, n_tokens int, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", index_rows).option("orc.bloom.filter.columns", key)
     .orc(out_dir))


def token_index(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Where each document's ids start in the whole sequence, their number and checksum.

    Files hold disjoint, ascending key ranges, so a running sum over one row per file gives
    each file's offset, and a running sum inside each file the rest.
    """
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        at, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4"))
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())

    rows = staged(spark.read.orc(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col(key).alias("key"), "n_tokens",
        checksum("ids").alias("ids_crc32")), "token-index")
    files = rows.groupBy("file").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("n"))
    ahead = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("key", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file").select(
        F.col("key").alias(key), (F.col("offset") + F.col("before")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token files under the checkpoint folder and index them.

    ``tokenizer`` is a tokenizer file that the driver can read; it defaults to the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = f"{run_dir(docs.sparkSession, 'tokens')}/ids"
    write_token_files(docs, folder, tokenizer_json)
    return token_index(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read from the files."""
    return tokenize_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
