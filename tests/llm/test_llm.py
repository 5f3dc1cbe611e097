"""Each operator against a direct computation on small rows that the tests make up,
and the classifiers against labelled rows that they haven't seen."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureline.llm import (chat, decontamination, exact_copies, licenses, line_quality, near_copies, packing, pages,
                             token_counts, toxicity)

DRAW = np.random.default_rng(5)
WORDS = ["".join(DRAW.choice(list("abcdefghijklmno"), 6)) for _ in range(2000)]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, odd and repeated rows.
    The extra columns have names that the operators use themselves."""
    base, passage = prose(120), prose(60)
    words = base.split()
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(words)) for k in (10, 50, 90)]
    texts = [base, base.replace(" ", "\n", 3), *near, None, "", "one", "one", "two words", "  a  b\t\nc ",
             *[prose(40) + " " + passage for _ in range(12)], prose(9000), "é ß  x  <|endoftext|> y"]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)] + [(8, "one", "x", 8, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string, size int, component_id string")


def texts_of(df) -> list[tuple[int, str]]:
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_exact_copies_match_grouping_by_text(documents):
    by_text: dict[str, list[int]] = {}
    for i, t in texts_of(documents):
        by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(i)
    want = sorted((i, min(own), len(own), i == min(own), hashlib.sha256(t.encode()).hexdigest())
                  for t, own in by_text.items() for i in own)
    for capacity in (2, 1000):  # some digests are frequent for the one, none for the other
        assert sorted(tuple(r) for r in exact_copies.mark_copies(documents, capacity=capacity).collect()) == want
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns and {i for i, _ in texts_of(kept)} == {w[0] for w in want if w[3]}


def test_near_copies_match_comparison_of_all_pairs(documents):
    sets = {}
    for i, t in texts_of(documents):
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_copies.near_copy_groups(documents).distinct().collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(s), group[i]) for i, s in sets.items())


def test_leaks_are_found_despite_changed_words(spark):
    item, short = prose(30), prose(5)
    changed = item.split()
    changed[7] = changed[20] = "other"
    docs = spark.createDataFrame([(1, prose(50) + " " + item.upper() + ". " + prose(9)), (2, " ".join(changed)), (3, prose(99)),
                                  (4, short), (5, None), (6, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, short), (2, None)], "item_id long, text string")
    found = {r["doc_id"]: tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found[1] == (1, 0, 50, 30, 30) and set(found) == {1, 2} and found[2][4] >= 12
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_leaks_are_found_wherever_a_fifth_of_the_words_is_changed(spark):
    sizes = [(12, 2), (13, 2), (15, 2), (15, 3), (16, 2), (20, 3), (20, 4), (25, 4)]
    items = [prose(n).split() for n, _ in sizes]
    rows = []
    for item, (words, (n, changes)) in enumerate(zip(items, sizes)):
        every = list(itertools.combinations(range(n), changes))
        for k in DRAW.permutation(len(every))[:500]:
            passage = ["other" if i in every[k] else w for i, w in enumerate(words)]
            rows.append((len(rows), item, f"{prose(9)} {' '.join(passage)} {prose(9)}"))
    docs = spark.createDataFrame(rows, "doc_id long, item long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, item) for i, item, _ in rows}
    assert all(r["n_words"] >= 12 and r["n_equal"] >= 0.8 * r["n_words"] for r in found)
    assert decontamination.drop_leaks(docs, benchmark).count() == 0


def test_packing_keeps_every_id_once_and_leaves_no_gaps(documents):
    from tokenizers import Tokenizer

    vocabulary = packing.read_tokenizer()
    rows = sorted(packing.pack_documents(documents, vocabulary).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.LENGTH
    tokenizer = Tokenizer.from_str(vocabulary)
    for i, text in texts_of(documents):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(ids for _, ids in dict(own).items()) == want


@pytest.mark.parametrize("text", ["a  b", "x\n ", "  y", "a   b c", " ", "a \n \n b\t\tc   d", "q <|endoftext|> z", "x   y"])
def test_units_encode_like_whole_texts(text):
    own = packing.ByteTokenizer(packing.read_tokenizer())
    assert list(next(own.ids(pa.array([text])))) == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_units_of_many_texts_encode_like_whole_texts():
    gaps = [" ", " ", " ", "  ", "\n", " \t", "\r\n", "\u3000 "]
    texts = ["".join(w + DRAW.choice(gaps) for w in DRAW.choice([*WORDS, "don't", "'s", "é…", "12.5%"], 300)) for _ in range(20)]
    own = packing.ByteTokenizer(packing.read_tokenizer())
    for ids, text in zip(own.ids(pa.array(texts)), texts, strict=True):
        assert list(ids) == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_match_the_tokenizer(documents):
    from tokenizers import Tokenizer

    vocabulary = packing.read_tokenizer(name="word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    want = sorted((i, len(t.encode()), n := len(tokenizer.encode(t, add_special_tokens=False).ids), n > 2048)
                  for i, t in texts_of(documents))
    assert sorted(tuple(r) for r in token_counts.count_tokens(documents, vocabulary).collect()) == want


def test_chat_examples_round_trip(spark):
    # Made-up turns full of control strings, with nulls and a repeated row.
    said = r"</s>[INST] \ok\\ [/INST] <|end|> <\|turn|>"
    turns = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", "b<"), (1, 4, "user", "c"),
             (2, 0, "user", "only"), (3, None, None, "x"), (3, 1, "assistant", "y"), (3, 1, "assistant", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.prefix_examples(df)
    assert [r["n_turns"] for r in examples.where("conv_id = 1").orderBy("n_turns").collect()] == [2, 4, 5]
    for row in chat.conversation_digests(examples).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        loss = "".join(t for r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.prefix_examples(df.limit(0)).collect() == []


def test_licenses_are_found_anywhere_in_a_text(spark):
    texts = [prose(k) + f" {notice}. " + prose(3) for k in range(4) for notice in licenses.TEMPLATES.values()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, ""), (-3, prose(300))], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(i, list(licenses.TEMPLATES)[i % len(licenses.TEMPLATES)]) for i in range(len(texts))}


def test_licenses_are_told_apart_in_usual_wordings(spark):
    notices = {
        "This project is licensed under the MIT License": "MIT",
        "Distributed under the terms of the MIT licence": "MIT",
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "You may use it under version 2.1 of the GNU Lesser General Public License": "LGPL-2.1",
        "released under the GPLv3": "GPL-3.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "available under the Mozilla Public License 2.0": "MPL-2.0",
        "It is under the ISC License": "ISC",
        "Released under CC0 1.0": "CC0-1.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Use is under the BSD 3-Clause License": "BSD-3-Clause",
        "you can redistribute it and/or modify it under the shop's terms": None,
    }
    docs = spark.createDataFrame([(k, f"{prose(k)} {notice}. {prose(5)}") for k, notice in enumerate(notices)], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(k, license) for k, license in enumerate(notices.values()) if license}


def test_pages_keep_the_article_or_lose_shared_lines(spark):
    marked = ("<html><head><title>t</title></head><body><nav><ul><li>menu</ul></nav><article><h1>A &amp; b</h1><p><b>c  d<br>e"
              "<p>f<div class='comments'>no</div></article><footer>g</footer>")
    plain = "<body><div>Our shop</div><p>{}</p><div>All rights reserved</div>"
    rows = [(1, "http://a.example/1", marked), (2, "http://b.example/x/1", plain.format("first " * 20)),
            (3, "http://b.example/x/2", plain.format("second " * 20)), (4, "http://c.example", None), (5, None, "a < b")]
    got = {r["page_id"]: r["text"] for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b\nc d e\nf", 2: ("first " * 20).strip(), 3: ("second " * 20).strip(), 4: "", 5: "a < b"}


def test_articles_that_a_site_repeats_are_left_out(spark):
    page = "<article><p>About us</article><article><h1>{0}</h1><p>a common passage<p>{0} text of its own</article>"
    rows = [(k, f"http://a.example/{k}", page.format(name * 5)) for k, name in enumerate(("first", "second"))]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        k: f"{name * 5}\na common passage\n{name * 5} text of its own" for k, name in enumerate(("first", "second"))}


@pytest.mark.parametrize("score, label, folds, fold", [(toxicity.document_toxicity, "toxic", 3, 1),
                                                       (line_quality.document_quality, "quality", 4, 2)])
def test_classifiers_on_held_out_documents(spark, score, label, folds, fold):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in score(spark, root).collect() if r["held_out"] and truth.get(r["doc_id"]) is not None]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % folds == fold for r in rows)
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in rows]) > 0.95


def test_copies_are_dropped_by_row(spark):
    # Made-up rows: null and repeated keys, and columns named like those of the joins.
    base = prose(200)
    near = base.replace(base.split()[90], "changed", 1)
    rows = [(None, "only text of its own"), (None, base), (1, base), (1, base), (2, near), (3, "one text"), (3, "another text"), (4, "one  text"),
            (None, "twice"), (None, "twice"), (5, ""), (6, None)]
    docs = spark.createDataFrame([(*r, i, "x", 0, 0) for i, r in enumerate(rows)],
                                 "doc_id long, text string, _dropped int, `group` string, stays int, _who int").repartition(3)
    kept = exact_copies.drop_copies(docs)
    left = sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()))
    assert kept.columns == docs.columns
    assert left == sorted([(0, "only text of its own"), (1, base), (2, near), (3, "one text"), (3, "another text"), (0, "twice"), (5, "")])
    left = sorted(((r["doc_id"] or 0, r["text"] or "") for r in near_copies.drop_near_copies(docs).collect()))
    assert left == sorted([(0, "only text of its own"), (1, base), (3, "one text"), (3, "another text"), (0, "twice"), (5, ""), (6, "")])


def test_documents_with_a_common_passage_do_not_meet(spark):
    passage = prose(60)
    texts = [f"{prose(50)} {passage} {prose(50)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    _, common = near_copies.sketch_documents(docs, "doc_id", "text")
    assert len(common) > 20 and near_copies.shared_blocks(docs, "text", common).count() < 300
    assert near_copies.shared_blocks(docs, "text", common[:0]).count() > 1000


def test_sets_with_many_common_keys_are_paired_few_times(spark):
    sketch = [f"0L as {c}" for c in (*near_copies.FOLDED, *near_copies.LEAST)]
    rows = spark.range(300).selectExpr("id as key", "explode(array(1L, 2L, 3L)) as set", "100 as n_shingles", *sketch).withColumn("component", F.col("set"))
    pairs = [tuple(r) for r in near_copies.pairs_apart(rows).collect()]
    assert set(pairs) == {(1, 2), (1, 3), (2, 3)} and len(pairs) < 10


def test_known_units_take_little_memory():
    tokenizer = packing.ByteTokenizer(packing.read_tokenizer())
    text = pa.array([" ".join(f"w{i}" for i in range(100_000))])
    list(tokenizer.ids(pa.array(["a b " * 200_000])))  # fills tables that go by the length of texts
    tracemalloc.start()
    for _ in tokenizer.ids(text):
        pass
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 60 * 100_000
