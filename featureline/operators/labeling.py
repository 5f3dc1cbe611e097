"""Weak supervision: labelling rules, their summary, majority vote, the
Dawid-Skene label model, slices and slice scores, lexicon rules.

A rule is a named Column expression voting a class (0, 1, ...) or -1 to
abstain. All rules are evaluated in one projection into a ``votes`` array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ABSTAIN = -1
MAX_PATTERNS = 200_000


def keyword_rule(text: Column, words: Sequence[str], vote: int) -> Column:
    """``vote`` when any word occurs as a substring, else abstain."""
    hit = None
    for w in words:
        h = text.contains(w)
        hit = h if hit is None else (hit | h)
    return F.when(hit, F.lit(vote)).otherwise(F.lit(ABSTAIN))


def apply_lfs(df: DataFrame, rules: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """(keep..., votes): the rule votes of each row in rule order."""
    return df.select(*keep, F.array(*[r.cast("int") for r in rules.values()]).alias("votes"))


def vote_counts(votes: str = "votes") -> tuple[Column, Column]:
    """Numbers of spam (1) and ham (0) votes in a votes array."""
    v = F.col(votes)
    return (F.size(F.filter(v, lambda x: x == 1)).cast("int"), F.size(F.filter(v, lambda x: x == 0)).cast("int"))


def majority_vote(votes: str = "votes") -> Column:
    """The class with strictly more votes; -1 on ties, all-abstain included."""
    n_spam, n_ham = vote_counts(votes)
    return F.when(n_spam > n_ham, 1).when(n_ham > n_spam, 0).otherwise(ABSTAIN).cast("int")


def vote_histogram(df: DataFrame, votes: str = "votes") -> DataFrame:
    """Rows per number of non-abstaining votes, with their share."""
    n = F.size(F.filter(F.col(votes), lambda x: x != ABSTAIN)).cast("int")
    counts = df.groupBy(n.alias("n_votes")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.count()
    return counts.select("n_votes", "n_rows", (F.col("n_rows") / F.lit(total)).alias("share"))


def lf_summary(df: DataFrame, rule_names: Sequence[str], label: str | None = None,
               votes: str = "votes") -> DataFrame:
    """Per rule: polarity, coverage, overlaps and conflicts as shares of all
    rows; correct, incorrect and accuracy on labelled rows it voted on."""
    total = df.count()
    n_spam, n_ham = vote_counts(votes)
    lab = F.col(label) if label else F.lit(None).cast("int")
    rows = df.select(F.posexplode(votes).alias("j", "v"), n_spam.alias("_s"), n_ham.alias("_h"), lab.alias("_y"))
    voted = rows.where(F.col("v") != ABSTAIN)
    others = F.col("_s") + F.col("_h") - 1
    conflict = F.when(F.col("v") == 1, F.col("_h") > 0).when(F.col("v") == 0, F.col("_s") > 0).otherwise(
        (F.col("_s") + F.col("_h")) > 1)
    stats = voted.groupBy("j").agg(
        F.array_sort(F.collect_set("v")).alias("polarity"), F.count(F.lit(1)).alias("_n"),
        F.count_if(others > 0).alias("_o"), F.count_if(conflict).alias("_c"),
        F.count_if(F.col("_y").isNotNull() & (F.col("_y") == F.col("v"))).alias("correct"),
        F.count_if(F.col("_y").isNotNull() & (F.col("_y") != F.col("v"))).alias("incorrect"))
    names = df.sparkSession.createDataFrame(list(enumerate(rule_names)), "j int, rule string")
    out = names.join(stats, "j", "left")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("long")
    incorrect = F.coalesce(F.col("incorrect"), F.lit(0)).cast("long")
    return out.select("rule", F.coalesce(F.col("polarity"), F.array().cast("array<int>")).alias("polarity"),
                      (F.coalesce(F.col("_n"), F.lit(0)) / total).alias("coverage"),
                      (F.coalesce(F.col("_o"), F.lit(0)) / total).alias("overlaps"),
                      (F.coalesce(F.col("_c"), F.lit(0)) / total).alias("conflicts"),
                      correct.alias("correct"), incorrect.alias("incorrect"),
                      F.when(correct + incorrect > 0, correct / (correct + incorrect)).alias("accuracy"))


def _dawid_skene(patterns: np.ndarray, counts: np.ndarray, classes: int, outputs: list[int],
                 tol: float, max_rounds: int) -> np.ndarray:
    """EM over distinct vote patterns weighted by their counts. Starts from
    majority-vote posteriors (uniform on ties) and returns P(class | pattern)."""
    m = patterns.shape[1]
    post = np.zeros((len(patterns), classes))
    for i, row in enumerate(patterns):
        tally = np.array([(row == c).sum() for c in range(classes)], dtype=float)
        best = np.flatnonzero(tally == tally.max())
        post[i, best] = 1.0 / len(best)
    out_index = {o: k for k, o in enumerate(outputs)}
    onehot = np.zeros((len(patterns), m, len(outputs)))
    for i, row in enumerate(patterns):
        for j, v in enumerate(row):
            onehot[i, j, out_index[int(v)]] = 1.0
    w = counts.astype(float)
    for _ in range(max_rounds):
        weighted = post * w[:, None]
        prior = weighted.sum(axis=0) / weighted.sum()
        # theta[c, j, o]: share of class-c weight where rule j output o.
        theta = np.einsum("pc,pjo->cjo", weighted, onehot)
        theta /= np.maximum(theta.sum(axis=2, keepdims=True), 1e-300)
        # A zero probability becomes a very large negative log, so that 0 · log 0
        # terms of outputs a pattern does not have stay 0 instead of NaN.
        log_theta = np.log(np.maximum(theta, 1e-300))
        log_lik = np.einsum("pjo,cjo->pc", onehot, log_theta) + np.log(np.maximum(prior, 1e-300))[None, :]
        top = np.max(log_lik, axis=1, keepdims=True)
        top = np.where(np.isfinite(top), top, 0.0)
        lik = np.exp(log_lik - top)
        norm = lik.sum(axis=1, keepdims=True)
        new = np.where(norm > 0, lik / np.where(norm > 0, norm, 1.0), post)
        moved = np.max(np.abs(new - post))
        post = new
        if moved <= tol:
            break
    return post


def accuracy_posteriors(patterns: np.ndarray, counts: np.ndarray, start: float = 0.7, bounds: tuple[float, float] = (0.55, 0.95),
                        tol: float = 1e-9, max_rounds: int = 500) -> np.ndarray:
    """P(class 1 | pattern) under one accuracy per rule, the chance that a vote it casts
    is right. Both classes count as equally frequent, and abstaining says nothing, so rules
    that only ever vote one class don't shift the balance. The bounds keep each rule better
    than chance and none beyond doubt."""
    sign = np.where(patterns == ABSTAIN, 0, np.where(patterns == 1, 1, -1))
    accuracy = np.full(patterns.shape[1], start)
    cast = (sign != 0) * counts[:, None]
    for _ in range(max_rounds):
        post = 1 / (1 + np.exp(-sign @ np.log(accuracy / (1 - accuracy))))
        right = np.where(sign > 0, post[:, None], 1 - post[:, None]) * cast
        new = np.clip(right.sum(0) / np.maximum(cast.sum(0), 1), *bounds)
        new[cast.sum(0) == 0] = start
        moved, accuracy = np.abs(new - accuracy).max(), new
        if moved <= tol:
            break
    return 1 / (1 + np.exp(-sign @ np.log(accuracy / (1 - accuracy))))


def vote_patterns(df: DataFrame, votes: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of the label matrix and how often each occurs."""
    rows = df.groupBy(votes).agg(F.count(F.lit(1)).alias("_n")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} distinct vote patterns; too many rules for pattern-level EM")
    return np.array([list(r[votes]) for r in rows], dtype=int), np.array([r["_n"] for r in rows], dtype=float)


def with_posteriors(df: DataFrame, votes: str, patterns: np.ndarray, posteriors: np.ndarray) -> DataFrame:
    table = df.sparkSession.createDataFrame(
        [(list(map(int, p)), float(q)) for p, q in zip(patterns, posteriors)], f"{votes} array<int>, prob_1 double")
    return df.join(table, votes, "left")


def accuracy_label_model(df: DataFrame, votes: str = "votes") -> DataFrame:
    """Adds ``prob_1``, the posterior of class 1 of two, from one accuracy per rule that is
    learned without gold labels (see :func:`accuracy_posteriors`). Suits rules that mostly
    vote a single class, whose full output distributions the votes alone can't tell."""
    patterns, counts = vote_patterns(df, votes)
    return with_posteriors(df, votes, patterns, accuracy_posteriors(patterns, counts) if len(counts) else counts)


def label_model(df: DataFrame, votes: str = "votes", classes: int = 2, tol: float = 1e-9,
                max_rounds: int = 500) -> DataFrame:
    """Dawid-Skene label model fitted without gold labels: a class prior and,
    per rule and true class, a distribution over the rule's outputs.

    Spark counts the distinct vote patterns (at most 3^m for m binary rules,
    whatever the row count); EM runs over those weighted patterns; the
    posterior of each pattern is joined back to the rows. Adds ``prob_1``
    (the posterior of class 1) to every row.
    """
    patterns, counts = vote_patterns(df, votes)
    post = _dawid_skene(patterns, counts, classes, [ABSTAIN, *range(classes)], tol, max_rounds)
    return with_posteriors(df, votes, patterns, post[:, 1])


def slice_scores(df: DataFrame, slices: dict[str, Column], label: str, pred: str) -> DataFrame:
    """F1 of class 1 (0 when undefined) and labelled row counts per slice;
    slices may overlap. One pass: each row is exploded to its slices."""
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in slices.items()]), lambda s: s.isNotNull())
    long = df.where(F.col(label).isNotNull()).select(F.explode(tags).alias("slice"), label, pred)
    y, p = F.col(label) == 1, F.col(pred) == 1
    agg = long.groupBy("slice").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(y & p).alias("tp"),
                                    F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"))
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    names = df.sparkSession.createDataFrame([(s,) for s in slices], "slice string")
    return names.join(agg, "slice", "left").select(
        "slice", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(f1, F.lit(0.0)).alias("f1"))


def lexicon_scores(tokens: Column, positive: Sequence[str], negative: Sequence[str]) -> tuple[Column, Column]:
    """Polarity (p - q)/(p + q) and subjectivity (p + q)/n of a token array
    from positive and negative word lists (0 when undefined)."""
    pos = F.array(*[F.lit(w) for w in positive])
    neg = F.array(*[F.lit(w) for w in negative])
    p = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t)))
    q = F.size(F.filter(tokens, lambda t: F.array_contains(neg, t)))
    n = F.size(tokens)
    polarity = F.when(p + q > 0, (p - q) / (p + q)).otherwise(F.lit(0.0))
    subjectivity = F.when(n > 0, (p + q) / n).otherwise(F.lit(0.0))
    return polarity.cast("double"), subjectivity.cast("double")
