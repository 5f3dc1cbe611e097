"""Documents whose sets of word shingles are nearly equal, found by parity sketches.

Each shingle of a document flips one bit of a long, sparse sketch, so two sketches
differ in no more bits than the sets differ in shingles. Sets of Jaccard similarity
0.8 or more differ in at most a quarter as many shingles as the smaller one has. By
the pigeonhole principle, of one more block of the sketch than that one must be equal
in both. This holds whatever the order from which documents take their first blocks,
as long as all use the same: blocks that very many documents have come last, so that
documents with a common passage, but little else in common, don't meet. Documents of
similar size that meet in an equal block are compared by short sketches, and then by
their whole texts.

Of the documents that meet in a block, each is first compared to the one that shares
most blocks with others, which ties a family of copies together without pairing all
its members. Only those that remain in different components are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from featureline.llm.components import connected_components
from featureline.llm.joins import IDENTITY, broadcast_keys, identity, one_of_each
from featureline.llm.words import distinct, mix, ngrams, release_memory, split_words, sums, text_slices
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table

SHINGLE = 5
# A short sketch of all shingles, whose bits differ no more than the sets do.
PARITY = [f"parity{k}" for k in range(32)]
FOLDED = [f"folded{k}" for k in range(8)]
# One of the least shingle in each hash bin, which long documents don't saturate.
BINS = 256
LEAST = [f"least{k}" for k in range(16)]
# Of two similar sets a fifth of the bins differ, each by two bits; 110 or more do with
# a chance under 1e-14.
MOST_DIFFERING = 220
# How many frequent blocks a task and all of them remember for the common order.
COMMON_BLOCKS = 50_000
# By how many of its earlier blocks a pair is known to have met before.
EARLIER = 4


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of consecutive texts, and the texts' offsets."""
    for _, data, offsets in text_slices(texts):
        yield distinct(*ngrams(split_words(data, offsets, lower=True), SHINGLE))


def blocks_of(shingles: np.ndarray, offsets: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """All non-empty sketch blocks of sets smaller than ``top``, with the sets' offsets. A
    block is carried as the exclusive or of its shingles. There are enough blocks for any
    set to fill the quarter that it needs, short of hashes that all but coincide."""
    blocks = max(128, top * 2 // 5)
    block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    edge = np.ones(len(shingles), bool)
    edge[1:] = block[1:] != block[:-1]
    edge[offsets[:-1][np.diff(offsets) > 0]] = True
    first = np.flatnonzero(edge)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    parity = np.bitwise_xor.reduceat(mix(shingles), first)
    return mix(parity + block[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(top)), np.searchsorted(first, offsets)


def _select(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some texts only, with their offsets."""
    sizes = np.diff(offsets)
    return values[np.repeat(rows, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])])


def size_bands(shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sets, their blocks and the sets' offsets, for each size band. A pair meets in the band
    of its larger set, so a set is also in the next band if a set a quarter larger lies there."""
    sizes = np.diff(offsets)
    own = 2 ** (np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1)
    for band, member in ((own, sizes > 0), (own * 2, sizes * 5 >= own * 4)):
        for top in np.unique(band[member]).tolist():
            rows = member & (band == top)
            yield np.flatnonzero(rows), *blocks_of(*_select(shingles, offsets, rows), top)


class CommonBlocks:
    """The blocks that most documents have, in bounded memory: when there are too many, all
    counts are lowered by that of the first block beyond the limit."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.new: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        if sum(map(len, self.new)) > 12 * COMMON_BLOCKS:
            self.settle()

    def settle(self) -> None:
        keys, where, counts = np.unique(np.concatenate([self.keys, *self.new]), return_inverse=True, return_counts=True)
        counts[where[:len(self.keys)]] += self.counts - 1
        floor = np.partition(counts, -COMMON_BLOCKS - 1)[-COMMON_BLOCKS - 1] if len(counts) > COMMON_BLOCKS else 0
        self.keys, self.counts, self.new = keys[counts > floor], counts[counts > floor] - floor, []


def unseen(codes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which sets are not in ``seen`` yet, nor repeat an earlier one; adds them."""
    new = np.zeros(len(codes), bool)
    for i, code in enumerate(codes.tolist()):
        new[i] = code not in seen
        seen.add(code)
    return new


def parity_bits(values: np.ndarray, sets: np.ndarray, n: int, longs: int) -> np.ndarray:
    """Parity sketches of n sets as rows of 64-bit numbers."""
    bits = longs * 64
    flipped = sets * bits + (mix(values ^ np.uint64(1)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(flipped, minlength=n * bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").reshape(-1, longs)


def least_of_bins(shingles: np.ndarray, sets: np.ndarray, n: int) -> np.ndarray:
    """Places of the least shingle in each of ``BINS`` hash bins of each set."""
    least = np.full(n * BINS, -1)
    least[(sets * BINS + (mix(shingles) % np.uint64(BINS)).astype(np.int64))[::-1]] = np.arange(len(shingles))[::-1]
    return least[least >= 0]


def sketch_documents(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, np.ndarray]:
    """Stored: id, who (see :func:`identity`), n_shingles, a hash of the set and both short
    sketches. Also returns the common blocks, the rarest first."""
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    columns = ["n_shingles", "set", *PARITY, *LEAST]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, last, seen = CommonBlocks(), None, set()
        names = ["id", *IDENTITY, *columns, "blocks", "counts"]
        for batch in batches:
            done = 0
            for shingles, offsets in shingle_sets(batch.column(3)):
                n = len(offsets) - 1
                sets = np.repeat(np.arange(n), np.diff(offsets))
                codes = sums(mix(shingles + np.uint64(1)), offsets).view(np.int64)
                for _, keys, _ in size_bands(*_select(shingles, offsets, unseen(codes, seen))):
                    common.add(keys)
                least = least_of_bins(shingles, sets, n)
                bits = np.hstack([parity_bits(shingles, sets, n, len(PARITY)), parity_bits(shingles[least], sets[least], n, len(LEAST))])
                rows = [*[batch.column(k).slice(done, n) for k in range(3)], pa.array(np.diff(offsets)),
                        pa.array(codes), *map(pa.array, np.ascontiguousarray(bits.T))]
                last = [pa.nulls(1, r.type) for r in rows]
                yield pa.RecordBatch.from_arrays([*rows, *[pa.nulls(n, pa.list_(pa.int64()))] * 2], names)
                done += n
        if last:  # one more row, with the blocks that several sets of the task have
            common.settle()
            several = common.counts > 1
            yield pa.RecordBatch.from_arrays([*last, pa.array([common.keys[several].view(np.int64)]), pa.array([common.counts[several]])], names)
        del common
        release_memory()

    schema = f"id {kind}, {IDENTITY[0]} long, {IDENTITY[1]} int, {', '.join(c + ' long' for c in columns)}, blocks array<long>, counts array<long>"
    stored = load_table(docs.select(F.col(key), *identity(docs, key, text), F.col(text)).mapInArrow(sketch, schema),
                        shared_path(spark, "near_copies", "sketches"))
    counted = stored.where(F.col("blocks").isNotNull()).select(F.inline(F.arrays_zip("blocks", "counts"))).groupBy("blocks").agg(
        F.sum("counts").alias("n")).where("n > 1").orderBy(F.desc("n"), "blocks").limit(COMMON_BLOCKS)
    common = np.array([r["blocks"] for r in counted.select("blocks").collect()], np.int64).view(np.uint64)
    return stored.where(F.col("n_shingles").isNotNull()).drop("blocks", "counts"), common[::-1]


def shared_blocks(docs: DataFrame, text: str, common: np.ndarray) -> DataFrame:
    """Stored: (key, set) for each block that several sets have among their first. A set takes
    one more block than it may differ in."""
    by_key = np.argsort(common)
    known = common[by_key]

    def first_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets in one task have their blocks listed once
        for batch in batches:
            for shingles, offsets in shingle_sets(batch.column(0)):
                codes = sums(mix(shingles + np.uint64(1)), offsets).view(np.int64)
                new = unseen(codes, seen)
                quota = np.diff(offsets) // 4 + 1
                found, owners = [], []
                for rows, keys, bounds in size_bands(shingles, offsets):
                    order = keys >> np.uint64(1)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                        order = np.where(known[at] == keys, by_key[at].astype(np.uint64) + np.uint64(1 << 63), order)
                    for row, a, b in zip(rows.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                        if new[row]:
                            found.append(keys[a:b][np.argsort(order[a:b])[:quota[row]]])
                            owners.append(np.full(len(found[-1]), codes[row]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))],
                                                     ["key", "set"])
        release_memory()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, told = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:  # sorted; the last row waits for the next batch
            keys, sets = (np.concatenate([old, batch.column(k).to_numpy()]) for k, old in enumerate((keys, sets)))
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
            keys, sets = keys[new], sets[new]
            same, shared = keys[1:] == keys[:-1], np.zeros(len(keys), bool)
            shared[1:] |= same
            shared[:-1] |= same
            if told:
                shared[0] = False
            told = bool(shared[-1]) or told and len(keys) == 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(sets[shared])], ["key", "set"])
            keys, sets = keys[-1:], sets[-1:]

    schema = "key long, set long"
    rows = docs.select(text).mapInArrow(first_blocks, schema).repartition("key").sortWithinPartitions("key", "set")
    return load_table(rows.mapInArrow(repeated, schema), shared_path(docs.sparkSession, "near_copies", "blocks"))


@F.arrow_udf(BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the shingle sets of two texts have a Jaccard similarity of 0.8 or more."""
    sets = [[s[x:y] for s, o in shingle_sets(texts) for x, y in zip(o[:-1], o[1:])] for texts in (a, b)]
    common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
    return pa.array([n > 0 and 100 * n >= 80 * (len(x) + len(y) - n) for n, x, y in zip(common, *sets)])


def differing(columns: list[str]) -> Column:
    """In how many bits the sketches of x and y differ."""
    return sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in columns), F.lit(0))


def may_be_similar(parity: list[str]) -> Column:
    """What the sizes of x and y and a parity sketch still allow. Similar sets differ in at most
    a ninth of the sum of their sizes."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (F.least(n, m) * 5 >= F.greatest(n, m) * 4) & (differing(parity) * 9 <= n + m)


def folded(parity: list[str], names: list[str]) -> list[Column]:
    """A shorter parity sketch of the same shingles: the exclusive or of the sketch's parts."""
    parts = [parity[k::len(names)] for k in range(len(names))]
    return [reduce(Column.bitwiseXOR, map(F.col, part)).alias(name) for part, name in zip(parts, names)]


def verified_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs of sets (a, b) that are similar by their sketches and then by whole texts,
    stored. Only texts that are still in question are moved."""
    spark = docs.sparkSession
    x, y = sketches.alias("x"), sketches.alias("y")
    pairs = load_table(pairs.distinct().join(x, F.col("a") == F.col("x.set")).join(y, F.col("b") == F.col("y.set")).where(
        may_be_similar(PARITY) & (differing(LEAST) <= MOST_DIFFERING)).select("a", "b"), shared_path(spark, "near_copies", "pairs"))
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    wanted = load_table(sketches.join(wanted, "set").select("set", *IDENTITY), shared_path(spark, "near_copies", "wanted"))
    rows = docs.select(F.col(text).alias("text"), *identity(docs, key, text))
    texts = load_table(rows.join(broadcast_keys(wanted), IDENTITY).select("set", "text").dropDuplicates(["set"]),
                       shared_path(spark, "near_copies", "texts"))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return load_table(both.where(similar("text_a", "text_b")).select("a", "b"), shared_path(spark, "near_copies", "links"))


def pairs_apart(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that meet in a key and may be similar. A
    pair is left out where it has met in one of the last keys of both before, so that sets
    with many common keys are paired few times."""
    earlier = F.collect_list("key").over(Window.partitionBy("set").orderBy("key").rowsBetween(-EARLIER, -1))
    rows = load_table(rows.withColumn("earlier", earlier), shared_path(rows.sparkSession, "near_copies", "rest"))
    return rows.alias("x").join(rows.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.set") < F.col("y.set")) & (
        F.col("x.component") != F.col("y.component")) & may_be_similar(FOLDED) & (differing(LEAST) <= MOST_DIFFERING) & ~F.arrays_overlap(
        "x.earlier", "y.earlier")).select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))


def linked_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's id, identity, n_shingles and ``group``: a number that all documents share
    which links connect, null without words."""
    spark = docs.sparkSession
    rows, common = sketch_documents(docs, key, text)
    met = shared_blocks(docs, text, common)
    sketches = load_table(rows.drop("id").join(met.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"]),
                          shared_path(spark, "near_copies", "candidates"))
    among = met.groupBy("key").agg(F.count(F.lit(1)).alias("among"))
    popular = met.join(among, "key").groupBy("set").agg(F.sum("among").alias("popular"))
    centres = met.join(popular, "set").groupBy("key").agg(F.max(F.struct("popular", "set"))["set"].alias("centre"))
    starred = met.join(centres, "key").where("set <> centre").select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b"))
    links = verified_links(starred, sketches, docs, key, text)
    reached = connected_components(links)

    placed = met.join(reached, F.col("set") == F.col("node"), "left").select("key", "set", F.coalesce("component", "set").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = placed.join(split.select("key"), "key").join(sketches.select("set", "n_shingles", *folded(PARITY, FOLDED), *LEAST), "set")
    more = verified_links(pairs_apart(rest), sketches, docs, key, text)
    if not more.isEmpty():
        reached = connected_components(links.union(more))
    return load_table(rows.join(reached, F.col("set") == F.col("node"), "left").select(
        "id", *IDENTITY, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("group")),
        shared_path(spark, "near_copies", "rows"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id.

    Documents are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of 0.8 or more; component_id is the smallest key that links
    reach, null if none of them has a key. A shorter text is one shingle; null and empty
    texts have none and are linked with nothing, equal sets always are. Rows that repeat a
    key, or lack one, are documents of their own; other columns are ignored; an empty table
    gives no rows.
    """
    rows = linked_rows(docs, key, text)
    least = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("id").alias("component_id"))
    return rows.join(least, "group", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that with the smallest key, with all columns."""
    return one_of_each(docs, key, text, linked_rows(docs, key, text))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents, over the whole table."""
    return near_copy_groups(read_table(spark, root, "documents"))
