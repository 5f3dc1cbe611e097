"""Text augmentation: name replacement, adjective swaps, synonym replacement,
and a policy that makes several copies of each row through drawn sequences
of those transforms.

A transform is a function ``(df, text, key, out) -> DataFrame`` that adds
column ``out`` holding the new text, or null when it does not apply; ``key``
names a per-copy string column used to draw seeded choices with
:func:`featureline.functions.hashing.uniform`. Intermediate values are
staged as columns (and dropped), so each is computed once per row and the
expression tree stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.hashing import uniform

Transform = Callable[[DataFrame, str, str, str], DataFrame]


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, r"\s+"), lambda t: t != "")


def _bare(token: Column) -> Column:
    return F.lower(F.regexp_replace(token, r"^[^\p{L}]+|[^\p{L}]+$", ""))


def _pick(arr: Column, key: Column, tag: str) -> Column:
    """A seeded uniform choice from a non-empty array."""
    return F.try_element_at(arr, (F.floor(uniform(key, 42, tag) * F.size(arr)) + 1).cast("int"))


def _positions(bare: Column, hit) -> Column:
    """1-based positions of the tokens for which ``hit`` is true. Lambdas
    here read only their own arguments, so the work stays linear in the
    number of tokens."""
    return F.filter(F.transform(bare, lambda t, i: F.when(hit(t), i + 1)), lambda i: i.isNotNull())


def _put(toks: Column, pos: Column, token: Column) -> Column:
    """``toks`` with the token at 1-based ``pos`` replaced by ``token``."""
    return F.concat(F.slice(toks, F.lit(1), pos - 1), F.array(token),
                    F.slice(toks, pos + 1, F.greatest(F.size(toks) - pos, F.lit(0))))


def _staged_tokens(df: DataFrame, text: str) -> DataFrame:
    df = df.withColumn("_toks", _tokens(F.col(text)))
    return df.withColumn("_bare", F.transform("_toks", _bare))


def replace_names(found: str, pool: Sequence[str]) -> Transform:
    """Replaces every occurrence of one detected name by a name drawn from
    ``pool``; null when no name occurs. ``found`` is an array column of the
    lower-case names detected in the row (from a join to a name lexicon);
    only those still present in the current text are candidates."""
    choices = F.array(*[F.lit(p) for p in pool])

    def apply(df: DataFrame, text: str, key: str, out: str) -> DataFrame:
        if not pool:
            return df.withColumn(out, F.lit(None).cast("string"))
        df = df.withColumn("_cand", F.array_intersect(F.coalesce(F.col(found), F.array().cast("array<string>")),
                                                      F.transform(_tokens(F.col(text)), _bare)))
        df = df.withColumn("_name", _pick(F.col("_cand"), F.col(key), ":name"))
        pattern = F.concat(F.lit("(?i)(?<![\\p{L}])\\Q"), F.col("_name"), F.lit("\\E(?![\\p{L}])"))
        df = df.withColumn(out, F.when(F.size("_cand") > 0, F.regexp_replace(
            F.col(text), pattern, _pick(choices, F.col(key), ":pool"))))
        return df.drop("_cand", "_name")
    return apply


def swap_adjectives(adjectives: Sequence[str]) -> Transform:
    """Swaps two adjective tokens chosen by seeded draws and joins the
    tokens with single spaces; null when fewer than two adjectives occur."""
    lexicon = F.array(*[F.lit(a.lower()) for a in adjectives])

    def apply(df: DataFrame, text: str, key: str, out: str) -> DataFrame:
        df = _staged_tokens(df, text)
        df = df.withColumn("_idx", _positions(F.col("_bare"), lambda t: F.array_contains(lexicon, t)))
        df = df.withColumn("_a", _pick(F.col("_idx"), F.col(key), ":a"))
        df = df.withColumn("_b", _pick(F.array_remove("_idx", F.col("_a")), F.col(key), ":b"))
        df = df.withColumn("_lo", F.least("_a", "_b")).withColumn("_hi", F.greatest("_a", "_b"))
        df = df.withColumn("_sw", _put(F.col("_toks"), F.col("_lo"), F.element_at("_toks", F.col("_hi"))))
        df = df.withColumn(out, F.when(F.size("_idx") >= 2, F.array_join(
            _put(F.col("_sw"), F.col("_hi"), F.element_at("_toks", F.col("_lo"))), " ")))
        return df.drop("_toks", "_bare", "_idx", "_a", "_b", "_lo", "_hi", "_sw")
    return apply


def replace_synonym(synonyms: dict[str, Sequence[str]]) -> Transform:
    """Replaces one word that has synonyms by its first synonym, when that
    differs from the word, and joins the tokens with single spaces; null
    when no word qualifies."""
    table = F.create_map(*[x for w, syn in synonyms.items() for x in (F.lit(w.lower()), F.lit(syn[0]))])

    def apply(df: DataFrame, text: str, key: str, out: str) -> DataFrame:
        df = _staged_tokens(df, text)
        df = df.withColumn("_idx", _positions(
            F.col("_bare"), lambda t: F.coalesce(F.lower(F.try_element_at(table, t)) != t, F.lit(False))))
        df = df.withColumn("_pos", _pick(F.col("_idx"), F.col(key), ":syn"))
        df = df.withColumn(out, F.when(F.size("_idx") > 0, F.array_join(_put(
            F.col("_toks"), F.col("_pos"), F.try_element_at(table, F.element_at("_bare", F.col("_pos")))), " ")))
        return df.drop("_toks", "_bare", "_idx", "_pos")
    return apply


def _barrier(df: DataFrame) -> DataFrame:
    """Passes every row through a one-element generator. The optimizer does
    not merge projections across a generator, so the next step reads this
    step's text as a value instead of inlining its whole expression (which
    would grow the plan exponentially with the number of steps)."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def augment(df: DataFrame, key: str, text: str, transforms: Sequence[Transform], n: int = 2, length: int = 2,
            p: Sequence[float] | None = None, keep_original: bool = True) -> DataFrame:
    """``n`` copies of each row, each passed through ``length`` transforms
    drawn uniformly (or with probabilities ``p``). A step that returns null
    leaves the text as it was; a copy where every step returned null is
    dropped. Adds ``copy`` (0 for the original) to the output."""
    weights = list(p) if p is not None else [1.0] * len(transforms)
    total = sum(weights)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    # Each step is its own projection, so the next step reads a column
    # instead of nesting the previous step's expression.
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn("_applied", F.lit(False))
    for step in range(length):
        out = out.withColumn("_k", F.concat_ws(":", F.col(key).cast("string"), F.col("copy").cast("string"),
                                               F.lit(str(step))))
        out = out.withColumn("_u", uniform(F.col("_k"), 42, ":tf"))
        chosen = None
        for i, tf in enumerate(transforms):
            out = tf(out, text, "_k", f"_r{i}")
            cond = (F.col("_u") < F.lit(edges[i])) if i < len(edges) else F.lit(True)
            chosen = F.when(cond, F.col(f"_r{i}")) if chosen is None else chosen.when(cond, F.col(f"_r{i}"))
        out = (out.withColumn("_step", chosen).drop(*[f"_r{i}" for i in range(len(transforms))], "_k", "_u")
               .withColumn("_applied", F.col("_applied") | F.col("_step").isNotNull())
               .withColumn(text, F.coalesce(F.col("_step"), F.col(text))).drop("_step"))
        out = _barrier(out)
    out = out.where("_applied").drop("_applied").select(*df.columns, "copy")
    if keep_original:
        out = df.withColumn("copy", F.lit(0)).unionByName(out)
    return out
