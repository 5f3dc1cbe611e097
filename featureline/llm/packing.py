"""Packing of tokenised documents into training sequences as a cutting-stock problem.

Documents are cut into full sequences and one shorter piece each. The lengths
of the pieces, in steps of ``STEP`` tokens, form a histogram of fixed size. A
linear program over patterns, the ways to fill one sequence, finds how often to
use which; a knapsack solved by dynamic programming names the next pattern
worth adding. Rounded down, the patterns claim ranges of ranks in every length
class, and the pieces take their places by rank: only the histogram ever
reaches the driver.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.llm.joins import broadcast_keys
from featureline.llm.words import _SPACE, release_memory, span_hashes, text_slices
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table

LENGTH = 2048
STEP = 16
GAP = 2e-3
# Ids that a task remembers, of units that it has met: a few bytes for each.
KNOWN_IDS = 2_000_000
# White space outside ASCII, as UTF-8.
OTHER_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"


class ByteTokenizer:
    """Ids of whole texts under a byte-level tokenizer that never joins a word to the
    one before it. White space with the word after it is one unit; each distinct
    unit is encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t["content"].encode()) for t in json.loads(tokenizer_json)["added_tokens"]]
        self.whole = re.compile(b"|".join([OTHER_SPACE, *special]))
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write the bytes 0 to 32 as the characters from U+0100.
        spaces = tuple(chr(256 + b) for b in np.flatnonzero(_SPACE))
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(spaces)]] = True
        # Sorted hashes of known units, and where in ``known`` the ids of each lie.
        self.codes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.known = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_units(self, units: list[bytes]) -> list[bytes]:
        """The ids of each unit. Those that open with their only white space are encoded
        a thousand at a time, as one text that is cut before every such opening."""
        found: list[bytes] = [b""] * len(units)
        opening = [not u[:1].strip() and u[1:2].strip() != b"" for u in units]
        plain, other = ([i for i, o in enumerate(opening) if o == kind] for kind in (True, False))
        for i, ids in zip(other, self.encode([units[i].decode() for i in other])):
            found[i] = ids
        for low in range(0, len(plain), 1000):
            own = plain[low:low + 1000]
            ids = self.encode([b"".join([units[i] for i in own]).decode()])[0]
            bounds = [*(np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4).tolist(), len(ids)]
            for i, a, b in zip(own, bounds[:-1], bounds[1:]):
                found[i] = ids[a:b]
        return found

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. A text in which other white space or special tokens
        could cross the units is encoded as a whole."""
        for _, data, offsets in text_slices(column):
            space = _SPACE[data]
            start = space.copy()
            start[1:] &= ~space[:-1]
            start[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(start)
            codes, first, place = np.unique(span_hashes(data, starts, np.append(starts[1:], len(data))[:len(starts)]),
                                            return_index=True, return_inverse=True)
            at = np.searchsorted(self.codes, codes)
            old = at < len(self.codes)
            old[old] = self.codes[at[old]] == codes[old]
            new = np.flatnonzero(~old)
            ends = np.append(starts[1:], len(data))
            text = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            found = self.encode_units([text[a:b] for a, b in spans])
            flat = np.concatenate([self.known, np.frombuffer(b"".join(found), "<u4")])
            begin, size = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.int32)
            begin[old], size[old] = self.begin[at[old]], self.size[at[old]]
            size[new] = np.fromiter(map(len, found), np.int32, len(found)) // 4
            begin[new] = len(self.known) + np.cumsum(size[new]) - size[new]
            if len(self.known) < KNOWN_IDS:
                self.codes, self.begin, self.size = (np.insert(known, at[new], values[new]) for known, values in (
                    (self.codes, codes), (self.begin, begin), (self.size, size)))
                self.known = flat
            begin, n = begin[place], size[place]
            total = np.concatenate([[0], np.cumsum(n)])
            ids = flat[np.repeat(begin - total[:-1], n) + np.arange(total[-1])]
            bounds = total[np.searchsorted(starts, offsets)]
            whole = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in self.whole.finditer(data)}
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if i in whole:
                    whole_text = text[offsets[i]:offsets[i + 1]].decode()
                    yield np.frombuffer(self.encode([whole_text])[0], "<u4")
                else:
                    yield ids[a:b]


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``LENGTH`` ids, stored: ``key``, start, doc_tokens, ids
    (little-endian 32-bit), length, and the writing task, length class and number
    within both, which rank the pieces. Null texts consist of the end id alone."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = ByteTokenizer(vocabulary.value), TaskContext.get().partitionId()
        counts = np.zeros(LENGTH // STEP + 1, np.int64)
        for batch in batches:
            rows, start, total, ids, length, size, place = [], [], [], [], [], [], []
            for row, found in enumerate(tokenizer.ids(batch.column(1))):
                own = np.concatenate([found, end])
                for low in range(0, len(own), LENGTH):
                    piece = own[low:low + LENGTH]
                    steps = -(-len(piece) // STEP)
                    for column, value in ((rows, row), (start, low), (total, len(own)), (ids, piece.tobytes()),
                                          (length, len(piece)), (size, steps), (place, counts[steps])):
                        column.append(value)
                    counts[steps] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in (start, total)],
                 pa.array(ids, pa.binary()), pa.array(length, pa.int64()), pa.array(np.full(len(rows), part), pa.int32()),
                 pa.array(size, pa.int32()), pa.array(place, pa.int64())],
                [key, "start", "doc_tokens", "ids", "length", "part", "size", "place"])
        del tokenizer
        release_memory()

    pieces = docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, start long, doc_tokens long, ids binary, length long, part int, size int, place long")
    return load_table(pieces, shared_path(docs.sparkSession, "packing", "pieces"))


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity``, as a count of each size."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            offers = worth[room - sizes[:fits]] + values[:fits]
            k = int(offers.argmax())
            if offers[k] > worth[room] + 1e-12:
                worth[room], last[room] = offers[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(worth[capacity]), pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, so that every size is used exactly
    ``demand`` times in few sequences. ``sizes`` ascend. The program ends within
    ``GAP`` of its optimum or of no waste at all."""
    m = len(sizes)
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ demand
    least = sizes @ demand / capacity
    for _ in range(rounds):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + GAP or uses.sum() <= least * (1 + GAP):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        uses = np.maximum(uses - ratio[leaves] * change, 0)
        uses[leaves] = ratio[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[leaves] = pattern
    times = np.floor(uses + 1e-6).astype(np.int64)
    left = demand - times @ patterns
    while (left < 0).any():
        times[int(np.flatnonzero((patterns[:, left.argmin()] > 0) & (times > 0))[0])] -= 1
        left = demand - times @ patterns
    extra = []
    while left.any():
        pattern, room = np.zeros(m, np.int64), capacity
        for k in range(m - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        extra.append(pattern)
        left = left - pattern
    return np.concatenate([patterns, np.array(extra, np.int64).reshape(-1, m)]), np.append(times, np.ones(len(extra), np.int64))


def place_pieces(pieces: DataFrame) -> DataFrame:
    """Adds sequence_id and offset to pieces that have part, size, place and length;
    all other columns are carried along. Sequences have no gaps."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("part", "size").agg(F.count(F.lit(1)).alias("_n"))
    histogram = sorted((r["size"], r["_n"]) for r in counts.groupBy("size").agg(F.sum("_n").alias("_n")).collect())
    schema = "size int, _low long, _high long, _each long, _first long"
    ranges, used, first = [], {}, 0
    if histogram:
        sizes, demand = map(np.array, zip(*histogram))
        patterns, times = cutting_patterns(sizes, demand, LENGTH // STEP)
        for pattern, n in zip(patterns.tolist(), times.tolist()):
            for size, each in zip(sizes.tolist(), pattern):
                if each and n:
                    low = used.get(size, 0)
                    used[size] = low + each * n
                    ranges.append((size, low, used[size], each, first))
            first += n
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = load_table(counts.select("part", "size", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")),
                        shared_path(spark, "packing", "shifts"))
    ranked = pieces.join(broadcast_keys(shifts), ["part", "size"]).withColumn("_rank", F.col("place") + F.col("_shift"))
    placed = ranked.join(F.broadcast(spark.createDataFrame(ranges, schema)), "size").where(
        (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_low")) / F.col("_each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop(
        "part", "size", "place", "_shift", "_rank", "_low", "_high", "_each", "_first")


def pack_documents(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, start, doc_tokens, ids, length, sequence_id, offset.

    Every id of every document lies in exactly one piece, repeated rows included. A
    sequence holds at most ``LENGTH`` ids. Other columns are ignored; an empty table
    gives no rows.
    """
    return place_pieces(cut_documents(docs, tokenizer_json, key=key, text=text))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file of ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_document_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum
    of its ids in place of these."""
    pieces = cut_documents(read_table(spark, root, "documents"), read_tokenizer())
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
