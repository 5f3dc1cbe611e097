"""Benchmark passages inside documents, found in spite of changed words.

A spaced seed is a fixed mask over consecutive words that ignores some places:
two passages that differ only there hash alike. The seeds of the benchmark are
joined to those of the documents, each hit fixes how the two texts line up, and
the aligned words around it are compared. The benchmark is taken in blocks of
bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.words import mix, split_words, text_slices
from featureline.sources.tables import read_table

# 1: the word counts, 0: it may differ. Wherever up to a fifth of the words are changed
# in a passage of 12 to 23 words, some mask fits between them; a longer passage has a
# part of that length with as few changes.
MASKS = ("11101011", "1101100111", "11001010010111", "111000001011", "111111")
LEAST_WORDS = 12
LEAST_PERCENT = 80
BLOCK_ITEMS = 10_000


def seeds(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask the places at which it fits into a text, and its hashes there."""
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    for number, mask in enumerate(MASKS):
        places = np.flatnonzero(room >= len(mask))
        total = np.full(len(places), number, np.uint64)
        for j in (j for j, bit in enumerate(mask) if bit == "1"):
            total += hashes[places + j] * (mix(np.array([j + 1], np.uint64)) | np.uint64(1))
        yield places, mix(total)


class PassageIndex:
    """Seeds of one block of benchmark items."""

    def __init__(self, texts: list[str]):
        hashes, offsets = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, data, text_offsets in text_slices(pa.array(texts, pa.large_string())):
            words = split_words(data, text_offsets, lower=True, punctuation=False)
            hashes.append(words.hashes)
            offsets.append(words.offsets[1:] + offsets[-1][-1])
        self.hashes, self.offsets = np.concatenate(hashes), np.concatenate(offsets)
        places, codes = map(np.concatenate, zip(*seeds(self.hashes, self.offsets)))
        order = np.argsort(codes, kind="stable")
        self.places, self.codes = places[order], codes[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.codes & np.uint64(len(self.seen) - 1)] = True

    def alignments(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) of all hits; a word of the item is ``shift``
        words later in the texts."""
        found = [np.zeros((0, 3), np.int64)]
        for places, codes in seeds(hashes, offsets):
            maybe = self.seen[codes & np.uint64(len(self.seen) - 1)]
            places, codes = places[maybe], codes[maybe]
            low, high = np.searchsorted(self.codes, codes, "left"), np.searchsorted(self.codes, codes, "right")
            n = high - low
            own = self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            there = np.repeat(places, n)
            found.append(np.stack([np.searchsorted(offsets, there, "right") - 1,
                                   np.searchsorted(self.offsets, own, "right") - 1, there - own], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first word in the text, words, equal words) of every overlap."""
        for first, data, text_offsets in text_slices(texts):
            words = split_words(data, text_offsets, lower=True, punctuation=False)
            for text, item, shift in self.alignments(words.hashes, words.offsets).tolist():
                low = max(self.offsets[item], words.offsets[text] - shift)
                high = min(self.offsets[item + 1], words.offsets[text + 1] - shift)
                start, end, equal = longest_overlap(self.hashes[low:high] == words.hashes[low + shift:high + shift])
                if end - start >= LEAST_WORDS:
                    yield first + text, item, int(low + shift + start - words.offsets[text]), end - start, equal


def longest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the longest run of which ``LEAST_PERCENT`` are
    equal. Changed words at its ends count only as far as ``LEAST_WORDS`` needs them."""
    score = np.concatenate([[0], np.cumsum(100 * equal - LEAST_PERCENT)])
    # A run meets the share if the score is no lower after it than before it.
    starts = np.searchsorted(-np.minimum.accumulate(score), -score)
    end = int((np.arange(len(score)) - starts).argmax())
    start = int(starts[end])
    while end - start > LEAST_WORDS and not equal[end - 1]:
        end -= 1
    while end - start > LEAST_WORDS and not equal[start]:
        start += 1
    return start, end, int(equal[start:end].sum())


def passage_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[tuple[list, PassageIndex]]:
    """Item ids and index of each block of the benchmark. Null texts have no words."""
    n = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))
    rows = benchmark.select(F.col(item).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for k in range(n):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).orderBy("item", "text").collect()
        if own:
            yield [r["item"] for r in own], PassageIndex([r["text"] for r in own])


def overlaps_column(spark: SparkSession, index: PassageIndex, text: str = "text") -> Column:
    """The overlaps of a text column with one block, as an array of structs."""
    shared = spark.sparkContext.broadcast(index)
    kind = pa.struct([("item", pa.int32()), ("start", pa.int64()), ("n_words", pa.int64()), ("n_equal", pa.int64())])

    @F.arrow_udf("array<struct<item int, start long, n_words long, n_equal long>>")
    def find(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        for row, *rest in shared.value.overlaps(texts):
            found[row].append(dict(zip(("item", "start", "n_words", "n_equal"), rest)))
        return pa.array(found, pa.list_(kind))

    return find(F.col(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row per overlap: ``key``, ``item``, start, n_words, n_equal.

    An overlap has at least ``LEAST_WORDS`` aligned words, ``LEAST_PERCENT`` of them
    equal but for letter case and punctuation; shorter items are not searched for. A passage that
    gained or lost a word appears as one overlap on each side. Null and empty texts
    have none, repeated rows and items each have their own; other columns are
    ignored. An empty benchmark gives no rows.
    """
    spark, out = docs.sparkSession, None
    for ids, index in passage_blocks(benchmark, item, item_text):
        kind = benchmark.schema[item].dataType
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids)), f"_number int, `{item}` {kind.simpleString()}"))
        found = docs.select(F.col(key), F.inline(overlaps_column(spark, index, text)))
        part = found.join(names, F.col("item") == F.col("_number")).select(key, item, "start", "n_words", "n_equal")
        out = part if out is None else out.unionByName(part)
    if out is None:
        kinds = [(key, docs), (item, benchmark)]
        return spark.createDataFrame([], ", ".join([f"`{c}` {t.schema[c].dataType.simpleString()}" for c, t in kinds])
                                     + ", start long, n_words long, n_equal long")
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for _, index in passage_blocks(benchmark):
        docs = docs.where(F.size(overlaps_column(docs.sparkSession, index, text)) == 0)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the benchmark that occurs in a document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
