"""Ranked search for the best documents of each query, over an index by length.

A term's weight in a document depends on how often it occurs there (tf) and on the
document's normaliser m, which follows from its length. The index therefore groups
the documents of a segment into strata of equal m, and the postings of a stratum by
tf: within such a group a term adds the same to every document, so its impact is
computed once. The highest tf of each term bounds what a query can reach in a stratum.
Strata with high bounds are visited first, and those that can't reach a query's best
documents so far are left out. All arithmetic is in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.llm.words import split_words, text_slices
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table

TOP = 50
SEGMENT_BYTES = 8 << 20
STRATUM_DOCS = 4096
ROW_GROUP_BYTES = 4 << 20
QUERIES_AT_ONCE = 1000
PAIRS_AT_ONCE = 1 << 19


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: how many terms each has with repeats, and of each
    text and distinct term the text's place in the run, the term's hash and its count.
    Terms are runs of letters, digits and anything outside ASCII; A-Z count as a-z."""
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, lower=True, punctuation=False)
        sizes = np.diff(words.offsets)
        text = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((words.hashes, text))
        text, terms = text[order], words.hashes[order].view(np.int64)
        first = np.ones(len(terms), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(first)
        yield sizes, text[starts], terms[starts], np.diff(np.append(starts, len(terms)))


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(sorted_values) else np.zeros(0, int)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


@dataclass
class Index:
    """``strata`` has one row per segment and normaliser, or several if very many of its
    documents have the same: m, the documents' ids, and for each group of postings its tf,
    term and size; ``places`` has the documents of all groups, as positions in ids.
    ``n_docs`` counts the documents with a term."""

    strata: DataFrame
    n_docs: int


def segment(ids: list[pa.Array], m: np.ndarray, docs: np.ndarray, terms: np.ndarray, tfs: np.ndarray) -> pa.RecordBatch:
    """The strata of a segment, whose documents are numbered in the order of ``ids``."""
    by_m = np.argsort(m, kind="stable")
    same = np.diff(np.append(runs(m[by_m]), len(m)))
    first = np.flatnonzero((np.arange(len(m)) - np.repeat(np.cumsum(same) - same, same)) % STRATUM_DOCS == 0)
    stratum = np.empty(len(m), np.int64)
    stratum[by_m] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(m))))
    place = np.empty(len(m), np.int64)
    place[by_m] = np.arange(len(m)) - first[stratum[by_m]]

    order = np.lexsort((terms, stratum[docs] * (tfs.max(initial=0) + 1) + tfs))
    docs, terms, tfs = docs[order], terms[order], tfs[order]
    own = stratum[docs]
    change = np.ones(len(docs), bool)
    change[1:] = (own[1:] != own[:-1]) | (tfs[1:] != tfs[:-1]) | (terms[1:] != terms[:-1])
    groups = np.flatnonzero(change)
    every = np.arange(len(first) + 1)
    group_bounds = np.searchsorted(own[groups], every)
    return pa.RecordBatch.from_arrays(
        [pa.array(m[by_m][first]), lists(np.append(first, len(m)), pa.concat_arrays(ids).take(pa.array(by_m))),
         lists(group_bounds, tfs[groups].astype(np.int32)), lists(group_bounds, terms[groups]),
         lists(group_bounds, np.diff(np.append(groups, len(docs))).astype(np.int32)),
         lists(np.searchsorted(own, every), place[docs].astype(np.int32))],
        ["m", "ids", "tfs", "terms", "sizes", "places"])


def build_index(docs: DataFrame, key: str, text: str, segment_bytes: int = SEGMENT_BYTES) -> Index:
    """A stored index of every document and term. Documents without terms are left out;
    each row is a document, whatever its key."""
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = terms = 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                sizes = np.diff(split_words(data, offsets, punctuation=False).offsets)
                docs, terms = docs + int((sizes > 0).sum()), terms + int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"docs": [docs], "terms": [terms]})

    totals = docs.select(text).mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        parts: list[tuple[np.ndarray, ...]] = []
        held = done = 0
        for batch in batches:
            row = 0
            for sizes, text_of, terms, counts in term_counts(batch.column(1)):
                kept = np.flatnonzero(sizes)
                number = np.cumsum(sizes > 0) - 1 + done
                m = np.array([50 + 50 * n * n_docs // n_terms for n in sizes[kept].tolist()], np.int64)
                ids.append(batch.column(0).take(pa.array(kept + row)))
                parts.append((m, number[text_of], terms, counts))
                row, done, held = row + len(sizes), done + len(kept), held + 6 * int(sizes.sum()) + 16 * len(sizes)
                if held > segment_bytes:
                    yield segment(ids, *map(np.concatenate, zip(*parts)))
                    ids, parts, held, done = [], [], 0, 0
        if done:
            yield segment(ids, *map(np.concatenate, zip(*parts)))

    kind = docs.schema[key].dataType.simpleString()
    strata = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        index, f"m long, ids array<{kind}>, tfs array<int>, terms array<long>, sizes array<int>, places array<int>")
    path = shared_path(spark, "search", "index")
    # Spark reads up to a whole row group of these long lists at once.
    strata.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return Index(spark.read.parquet(path), n_docs)


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the bounds of its lists."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def positions(sorted_terms: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Where each term stands in ``sorted_terms``, or -1."""
    at = np.minimum(np.searchsorted(sorted_terms, terms), len(sorted_terms) - 1)
    return np.where(sorted_terms[at] == terms, at, -1)


def term_weights(index: Index, terms: np.ndarray) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) of each of the sorted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(terms))
        for batch in batches:
            at = positions(terms, flat(batch.column(0))[0])
            df += np.bincount(at[at >= 0], flat(batch.column(1))[0][at >= 0], len(terms))
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(df[held].astype(np.int64))], ["place", "df"])

    found = index.strata.select("terms", "sizes").mapInArrow(count, "place long, df long").groupBy("place").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(terms), np.int64)
    for row in found.collect():
        weights[row["place"]] = math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * row["df"] + 1)))
    return weights


class Queries:
    """Queries as sets of weighted terms, and the best documents found for each so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, sets: list[np.ndarray], top: int):
        self.terms, self.weights, self.top = terms, weights, top
        self.members = np.concatenate([np.searchsorted(terms, s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
        by_term = np.argsort(self.members, kind="stable")
        self.term_of = self.members[by_term]
        self.query_of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[by_term]
        self.least = np.ones(len(sets), np.int64)  # what a document must score to be among the best
        self.found: list[pa.Table] = []
        self.waiting = 0

    def visit(self, batch: pa.RecordBatch) -> None:
        """Scores the documents of the strata, those with the highest bounds first."""
        tfs, bounds = flat(batch.column("tfs"))
        at = positions(self.terms, flat(batch.column("terms"))[0])
        sizes, (places, place_bounds) = flat(batch.column("sizes"))[0], flat(batch.column("places"))
        ms, ids = batch.column("m").to_numpy(), batch.column("ids")
        impacts = np.zeros(len(tfs), np.int64)
        reach = np.zeros((len(ms), len(self.least)), np.int64)
        for s, m in enumerate(ms.tolist()):
            own = slice(bounds[s], bounds[s + 1])
            level = runs(tfs[own])
            tf = tfs[own][level].astype(np.int64)
            saturation = np.repeat(1_000_000_000 * tf // (1000 * tf + 20 * m), np.diff(np.append(level, bounds[s + 1] - bounds[s])))
            impacts[own] = np.where(at[own] >= 0, self.weights[at[own]] * saturation, 0)
            highest = np.zeros(len(self.terms), np.int64)
            np.maximum.at(highest, at[own][at[own] >= 0], impacts[own][at[own] >= 0])
            reach[s] = np.add.reduceat(highest[self.members], self.starts)
        for s in np.argsort(-reach.max(1), kind="stable").tolist():
            wanted = reach[s] >= self.least
            if wanted.any():
                own = slice(bounds[s], bounds[s + 1])
                self.score(ids[s].values, wanted, at[own], impacts[own], sizes[own], places[place_bounds[s]:place_bounds[s + 1]])

    def score(self, ids: pa.Array, wanted: np.ndarray, at: np.ndarray, impacts: np.ndarray, sizes: np.ndarray,
              places: np.ndarray) -> None:
        """Adds up the impacts in one stratum for the ``wanted`` queries."""
        numbers = np.cumsum(wanted) - 1
        keep = wanted[self.query_of]
        query_of, per_term = numbers[self.query_of[keep]], np.bincount(self.term_of[keep], minlength=len(self.terms))
        first = np.cumsum(per_term) - per_term
        useful = (at >= 0) & (impacts > 0)
        useful[useful] = per_term[at[useful]] > 0
        posting = np.repeat(useful, sizes)
        docs, term, impact = places[posting], np.repeat(at[useful], sizes[useful]), np.repeat(impacts[useful], sizes[useful])
        width, total = int(wanted.sum()), np.zeros(len(ids) * int(wanted.sum()))
        ends = np.cumsum(per_term[term])
        start = 0
        while start < len(docs):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
            part = slice(start, stop)
            n = per_term[term[part]]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            cell = np.repeat(docs[part] * width, n) + query_of[np.repeat(first[term[part]], n) + within]
            # Sums stay below 2**53, where doubles are exact.
            total += np.bincount(cell, np.repeat(impact[part], n), len(total))
            start = stop
        scores = total.astype(np.int64).reshape(len(ids), width)
        doc, column = np.nonzero(scores >= self.least[wanted])
        self.found.append(pa.table([pa.array(np.flatnonzero(wanted)[column]), ids.take(pa.array(doc)), pa.array(scores[doc, column])],
                                   ["query", "id", "score"]))
        self.waiting += len(doc)
        if self.waiting > 4 * self.top * len(self.least):
            self.best()

    def best(self) -> pa.Table:
        """The best documents of each query so far; the others are forgotten."""
        table = pa.concat_tables(self.found).combine_chunks()
        table = table.take(pc.sort_indices(table, [("query", "ascending"), ("score", "descending"), ("id", "ascending")],
                                                   null_placement="at_start"))
        query = table["query"].to_numpy()
        first = runs(query)
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
        last = np.flatnonzero(rank == self.top - 1)
        self.least[query[last]] = table["score"].to_numpy()[last]
        table = table.filter(pa.array(rank < self.top))
        self.found, self.waiting = [table], 0
        return table


def search(index: Index, queries: DataFrame, key: str, text: str, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: ``key``, rank, doc_id, score.

    A document scores the sum of w * (10**9 tf div (1000 tf + 20 m)) over the query's
    distinct terms, with w from :func:`term_weights`. Equal scores rank by ascending
    document key, nulls first; documents that score 0 are left out. Rows that repeat a
    query's key are one query with the terms of all its texts; queries without terms, and
    an empty index, give no rows.
    """
    spark = index.strata.sparkSession
    kind, doc_kind = queries.schema[key].dataType.simpleString(), index.strata.schema["ids"].dataType.elementType.simpleString()
    out = shared_path(spark, "search", "found")
    found_schema = f"query {kind}, id {doc_kind}, score long"

    def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sizes, text_of, terms, _ in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text_of + done)), pa.array(terms)], ["query", "term"])
                done += len(sizes)

    sets = queries.select(F.col(key).alias("query"), text).mapInArrow(read_terms, f"query {kind}, term long").groupBy("query").agg(
        F.sort_array(F.collect_set("term")).alias("terms"))
    spark.createDataFrame([], found_schema).write.mode("overwrite").parquet(out)
    for block in batched(load_table(sets, shared_path(spark, "search", "queries")).toLocalIterator(), QUERIES_AT_ONCE):
        names = pa.array([r["query"] for r in block])
        own = [np.array(r["terms"], np.int64) for r in block]
        terms = np.unique(np.concatenate(own))
        weights = term_weights(index, terms)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = Queries(terms, weights, own, top)
            for batch in batches:
                asked.visit(batch)
            if asked.found:
                table = asked.best()
                yield from pa.table([names.take(table["query"].combine_chunks()), table["id"], table["score"]],
                                    ["query", "id", "score"]).to_batches()

        index.strata.mapInArrow(find, found_schema).write.mode("append").parquet(out)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return spark.read.parquet(out).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("query").alias(key), "rank", F.col("id").alias("doc_id"), "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, out of the whole table."""
    index = build_index(read_table(spark, root, "documents"), "doc_id", "text")
    return search(index, read_table(spark, root, "benchmark"), "item_id", "text")
