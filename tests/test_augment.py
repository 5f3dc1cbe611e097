"""Text augmentation: each transform on rows built here, the copy policy
against a plain-Python recomputation, and the comment augmentation job."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from featureline.operators.augment import augment, replace_names, replace_synonym, swap_adjectives
from featureline.plans import comments

ROWS = [
    ("1", "Anna said the good song is great", ["anna"]),
    ("2", "nothing here", None),
    ("3", "", []),
    ("4", None, None),
    ("4", "great GOOD nice, anna and ANNA", ["anna"]),  # repeated key, mixed case, punctuation
    ("5", "  spaced   out  good words great  ", []),
]
SCHEMA = "id string, text string, names array<string>"


def _one(spark, tf):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("key", F.lit("k"))
    return {(r["id"], r["text"]): r["out"] for r in tf(df, "text", "key", "out").collect()}


def test_swap_adjectives_swaps_two_and_needs_two(spark):
    got = _one(spark, swap_adjectives(["good", "great"]))
    assert got[("1", "Anna said the good song is great")] == "Anna said the great song is good"
    assert got[("2", "nothing here")] is None
    assert got[("3", "")] is None
    assert got[("4", None)] is None
    assert got[("5", "  spaced   out  good words great  ")] == "spaced out great words good"


def test_replace_synonym_uses_first_synonym(spark):
    got = _one(spark, replace_synonym({"song": ["tune", "melody"], "nice": ["nice"]}))
    assert got[("1", "Anna said the good song is great")] == "Anna said the good tune is great"
    # A synonym equal to its word does not count as a replacement.
    assert got[("4", "great GOOD nice, anna and ANNA")] is None
    assert got[("2", "nothing here")] is None


def test_replace_names_replaces_every_occurrence(spark):
    got = _one(spark, replace_names("names", ["Bo Li"]))
    assert got[("1", "Anna said the good song is great")] == "Bo Li said the good song is great"
    assert got[("4", "great GOOD nice, anna and ANNA")] == "great GOOD nice, Bo Li and Bo Li"
    assert got[("2", "nothing here")] is None
    assert got[("5", "  spaced   out  good words great  ")] is None


def _u(key: str, tag: str) -> float:
    return int(hashlib.md5(f"42:{key}{tag}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_augment_policy_matches_python(spark):
    # The swap needs two adjectives, the synonym needs "song": a plain-Python
    # model of the policy decides which copies survive and what they read.
    rows = [("a", "good song great"), ("b", "good nothing"), ("c", "song only"), ("d", "plain")]
    df = spark.createDataFrame(rows, "id string, text string")
    out = augment(df, "id", "text", [swap_adjectives(["good", "great"]), replace_synonym({"song": ["tune"]})],
                  n=3, length=2)
    got = sorted((r["id"], r["copy"], r["text"]) for r in out.collect())

    def swap(t):
        toks = t.split()
        idx = [i for i, w in enumerate(toks) if w in ("good", "great")]
        if len(idx) < 2:
            return None
        return " ".join(toks[idx[1]] if i == idx[0] else toks[idx[0]] if i == idx[1] else w for i, w in enumerate(toks))

    def syn(t):
        toks = t.split()
        return " ".join("tune" if w == "song" else w for w in toks) if "song" in toks else None

    want = [(i, 0, t) for i, t in rows]
    for i, t in rows:
        for c in range(1, 4):
            cur, applied = t, False
            for step in range(2):
                k = f"{i}:{c}:{step}"
                res = swap(cur) if _u(k, ":tf") < 0.5 else syn(cur)
                applied |= res is not None
                cur = res if res is not None else cur
            if applied:
                want.append((i, c, cur))
    assert got == sorted(want)


def test_comment_augment_keeps_originals_and_labels(spark, root):
    out = comments.comment_augment(spark, root).cache()
    src = comments.comments(spark, root)
    assert out.where("copy = 0").count() == src.count()
    assert out.where("copy = 0").select("comment_id", "text").exceptAll(src.select("comment_id", "text")).count() == 0
    copies = out.where("copy > 0")
    assert copies.count() > 0
    assert copies.groupBy("comment_id", "author", "date", "copy").count().where("count > 1").count() <= \
        src.groupBy("comment_id", "author", "date").count().where("count > 1").count() * 2
    labels = copies.join(src.select("comment_id", F.col("label").alias("orig")).dropDuplicates(), "comment_id")
    assert labels.where(F.col("label").eqNullSafe(F.col("orig"))).count() > 0
    assert set(r["copy"] for r in out.select("copy").distinct().collect()) <= {0, 1, 2}
    out.unpersist()
