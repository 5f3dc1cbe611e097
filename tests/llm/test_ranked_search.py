"""The search over an index against scores computed for every document. All texts are
made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from featureline.llm import ranked_search
from featureline.llm.ranked_search import build_index, search

DRAW = np.random.default_rng(3)
WORDS = ["".join(DRAW.choice(list("abcdeé1"), 3)) for _ in range(80)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def all_scores(docs: list[tuple], items: dict[int, str], top: int) -> list[tuple]:
    """The ranking by definition."""
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in held:
            m = 100 - 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms(text) if t in c)
            scores.append((-score, i is not None, i, score))
        best = sorted(s for s in scores if s[3] > 0)[:top]
        out += [(item, rank, i, score) for rank, (_, _, i, score) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("segment, at_once", [(1, 2), (1 << 24, 1000)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, segment, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    texts = [" ".join(DRAW.choice(WORDS, int(n))) for n in DRAW.integers(1, 60, 300)]
    texts += [texts[0]] * 40 + ["", None, "-- ,,", "AéB aÉb", " ".join(DRAW.choice(WORDS, 30_000))]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    items = {7: " ".join(WORDS[:9]), 8: texts[0].upper(), 9: "unknown", 10: "", 11: None, 12: "abé, ABé!"}
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, m int").repartition(3)
    queries = spark.createDataFrame([*items.items(), (7, items[7])], "item_id long, text string")
    found = search(build_index(table, "doc_id", "text", segment), queries, "item_id", "text", top=20)
    assert sorted(tuple(r) for r in found.collect()) == all_scores(docs, items, 20)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(build_index(docs.limit(0), "doc_id", "text"), items, "item_id", "text").collect() == []
    assert search(build_index(docs, "doc_id", "text"), items.limit(0), "item_id", "text").collect() == []
