"""Text features: tokenizers, n-gram bags, TF-IDF, hashed token ids, padding,
and token-block packing for language-model training data.

Tokenizing and hashing are native array expressions (``regexp_extract_all``,
``split``, ``transform`` over ``md5``), so they run inside code generation
without Python. Bags and document frequencies are grouped counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.operators.ordering import ROWS_PER_BUCKET, rank_within, running_total
from featureline.session import shared_path
from featureline.sources.tables import load_table

WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
LETTER_RUN = r"\p{L}+"
WHITESPACE = r"\s+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def regex_tokens(text, pattern: str, lower: bool = True) -> Column:
    """All maximal matches of ``pattern`` in the (lower-cased) text."""
    t = F.lower(_c(text)) if lower else _c(text)
    return F.regexp_extract_all(t, F.lit(f"({pattern})"), 1)


def whitespace_tokens(text, lower: bool = False) -> Column:
    """White-space separated words (line breaks included), no empty tokens."""
    t = F.lower(_c(text)) if lower else _c(text)
    return F.filter(F.split(t, WHITESPACE), lambda s: s != "")


def token_count(text) -> Column:
    return F.size(whitespace_tokens(text)).cast("int")


def ngrams(tokens, lo: int = 1, hi: int = 5) -> Column:
    """Every run of ``lo``..``hi`` consecutive tokens joined by one space."""
    toks = _c(tokens)

    def gram_of(n: int):
        return lambda i: F.array_join(F.slice(toks, i + 1, n), " ")
    parts = []
    for n in range(lo, hi + 1):
        idx = F.sequence(F.lit(0), F.size(toks) - n)
        grams = F.transform(idx, gram_of(n))
        parts.append(F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def bag_counts(df: DataFrame, key: str, terms: Column, name: str = "ngram") -> DataFrame:
    """(key, term, count) for the terms of each row."""
    return df.select(key, F.explode(terms).alias(name)).groupBy(key, name).agg(F.count(F.lit(1)).alias("count"))


def restrict_to(bag: DataFrame, vocabulary: DataFrame, term: str) -> DataFrame:
    """Keeps terms present in ``vocabulary`` (a one-column frame of terms)."""
    return bag.join(vocabulary, term, "left_semi").select(*bag.columns)


def tfidf(bag: DataFrame, key: str, term: str, train_keys: DataFrame, max_features: int) -> DataFrame:
    """L2-normalized TF-IDF of ``bag`` (key, term, count) over the
    ``max_features`` most frequent training terms (ties by term):
    idf = ln((1 + n) / (1 + df)) + 1 with n training rows."""
    train_bag = bag.join(train_keys, key, "left_semi")
    n = train_keys.count()
    stats = train_bag.groupBy(term).agg(F.sum("count").alias("_tot"), F.count(F.lit(1)).alias("_df"))
    top = stats.orderBy(F.desc("_tot"), F.asc(term)).limit(max_features)
    idf = top.select(term, (F.log((1.0 + n) / (1.0 + F.col("_df"))) + 1.0).alias("_idf"))
    weighted = bag.join(F.broadcast(idf), term).select(key, term, (F.col("count") * F.col("_idf")).alias("_w"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (weighted.join(norms, key).select(key, term, (F.col("_w") / F.col("_norm")).alias("weight"))
            .where(F.col("weight") != 0))


def md5_token_ids(tokens, modulus: int, offset: int = 1) -> Column:
    """Token id = (first 8 hex digits of md5 of the token) mod ``modulus`` + ``offset``."""
    return F.transform(_c(tokens), lambda t: (F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"),
                                                     F.lit(modulus)) + offset).cast("int"))


def pad_truncate(ids, length: int, pad: int = 0) -> tuple[Column, Column]:
    """The first ``length`` ids padded with ``pad``, and a 1/0 mask."""
    arr = F.slice(_c(ids), 1, length)
    fill = F.greatest(F.lit(0), F.lit(length) - F.size(arr))
    padded = F.concat(arr, F.array_repeat(F.lit(pad).cast("int"), fill))
    mask = F.concat(F.array_repeat(F.lit(1), F.size(arr)), F.array_repeat(F.lit(0), fill))
    return padded, mask


def pack_blocks(docs: DataFrame, order: list[str], ids: str, block: int, by: list[str] = (), keep_remainder: bool = False,
                deal: tuple[str, Callable[[Column], Column]] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Concatenates each group's token ids in ``order`` and cuts blocks.

    Documents are grouped by the columns ``by``, or ``deal`` names a new column and
    computes it from a document's 0-based rank. A document's start offset is the running
    total of the lengths before it, so block b takes positions [b·block, (b+1)·block).
    Token arrays are stored first, and only their lengths are ranked and summed. Each
    document is then cut into one slice per block it touches and blocks are assembled by
    grouping those slices: no task ever holds more than its share of the tokens, and the
    sequential buffer of a streaming packer becomes a parallel job. Returns (by..., block,
    input_ids, n_tokens) and keeps the incomplete last block of each group only with
    ``keep_remainder``.
    """
    tokens = load_table(docs.select(*by, *order, ids).withColumn("_row", F.monotonically_increasing_id()),
                        shared_path(docs.sparkSession, "packing", "tokens"))
    sized = tokens.select("_row", *by, *order, F.size(ids).cast("long").alias("_len"))
    by = list(by)
    if deal is not None:
        name, group_of = deal
        sized = rank_within(sized, order, name="_rank", rows_per_bucket=rows_per_bucket).withColumn(name, group_of(F.col("_rank")))
        by.append(name)
    sized = sized.where(F.col("_len") > 0)
    starts = running_total(sized, order, F.col("_len"), by=by, name="_start", rows_per_bucket=rows_per_bucket)
    offsets = tokens.select("_row", ids).join(starts.select("_row", *by, "_len", "_start"), "_row")
    first = F.floor(F.col("_start") / block)
    last = F.floor((F.col("_start") + F.col("_len") - 1) / block)

    def cut(b: Column) -> Column:
        lo = F.greatest(b * block, F.col("_start"))
        hi = F.least((b + 1) * block, F.col("_start") + F.col("_len"))
        own = F.slice(ids, (lo - F.col("_start") + 1).cast("int"), (hi - lo).cast("int"))
        return F.struct(b.alias("block"), lo.alias("_lo"), own.alias("_ids"))
    sliced = offsets.select(*by, F.inline(F.transform(F.sequence(first, last), cut)))
    blocks = sliced.groupBy(*by, "block").agg(F.sort_array(F.collect_list(F.struct("_lo", "_ids"))).alias("_parts"))
    out = blocks.select(*by, F.col("block").cast("long").alias("block"),
                        F.flatten(F.transform("_parts", lambda p: p["_ids"])).alias("input_ids"))
    out = out.withColumn("n_tokens", F.size("input_ids"))
    return out if keep_remainder else out.where(F.col("n_tokens") == block)
