"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence comes from simple measures of its own
text and of the lines before and after it; the chain prefers neighbouring lines
to agree. Forward-backward gives each line's probability of being good, and the
mean of these, weighted by line length, is the quality of the document. Fitting
is plain NumPy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.labelled import in_fold, labelled_texts
from featureline.llm.words import span_hashes, split_words, text_slices
from featureline.sources.tables import read_table

THRESHOLD = 0.7
ROWS_PER_CLASS = 3000
# Kinds of bytes whose shares describe a line.
KINDS = {
    "lower": [*range(97, 123)], "upper": [*range(65, 91)], "digit": [*range(48, 58)], "stop": [ord(c) for c in ".,;:?'\"-()"],
    "exclaim": [33], "symbol": [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], "other": [*range(128, 256)],
}
MEASURES = len(KINDS) + 5


def line_features(data: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of the lines of each text with those of both neighbours, the lengths
    of the lines and the offsets of the texts. Each text has one line at least."""
    breaks = np.flatnonzero(data == 10) + 1
    text_starts = text_offsets[:-1]
    starts = np.sort(np.concatenate([text_starts, breaks[~np.isin(breaks, text_offsets)]]), kind="stable")
    ends = np.append(starts[1:], len(data))
    offsets = np.append(np.searchsorted(starts, text_starts), len(starts))
    # Empty texts share their start with the next one; they come first there.
    same = np.flatnonzero(np.diff(text_starts) == 0) + 1
    for i in same:
        offsets[i] = offsets[i - 1] + 1
    length = ends - starts

    def per_line(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[ends] - total[starts]

    size = np.maximum(length, 1)
    table = np.zeros(256, np.int64)
    columns = []
    for members in KINDS.values():
        table[:] = 0
        table[members] = 1
        columns.append(per_line(table[data]) / size)
    words = split_words(data, text_offsets, lower=True)
    first = np.searchsorted(words.starts, starts)
    count = np.searchsorted(words.starts, ends) - first
    line = np.repeat(np.arange(len(starts)), count)
    order = np.lexsort((words.hashes, line))
    repeated = np.zeros(len(order), bool)
    repeated[1:] = (line[order][1:] == line[order][:-1]) & (words.hashes[order][1:] == words.hashes[order][:-1])
    codes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    by_code = np.lexsort((codes, text))
    again = np.zeros(len(codes), bool)
    again[by_code[1:]] = (text[by_code][1:] == text[by_code][:-1]) & (codes[by_code][1:] == codes[by_code][:-1])
    columns += [np.log1p(length) / 8, np.log1p(count) / 6, count / size * 4, np.bincount(
        line[order][repeated], minlength=len(starts)) / np.maximum(count, 1), (again & (length > 1)).astype(float)]
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    return np.concatenate([own, before, after, own[:, :7]**2, np.ones((len(own), 1))], axis=1), length, offsets


def _pass_on(odds: np.ndarray, agree: float) -> np.ndarray:
    """Log odds that a line hands to its neighbour when both agree with weight e**agree."""
    return np.logaddexp(odds + agree, 0) - np.logaddexp(odds, agree)


def forward_backward(evidence: np.ndarray, offsets: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds that reach each line from before and from after it, and those of its
    marginal. All texts advance together, a line at a time."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    first, last, sizes = offsets[:-1][order], offsets[1:][order] - 1, sizes[order]
    before, after = np.zeros(len(evidence)), np.zeros(len(evidence))
    for t in range(1, int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -t, "left"))
        a, b = first[:n] + t, last[:n] - t
        before[a] = _pass_on(before[a - 1] + evidence[a - 1], agree)
        after[b] = _pass_on(after[b + 1] + evidence[b + 1], agree)
    return before, after, before + after + evidence


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


class LineQualityModel:
    """Weights of the evidence, of agreement between neighbours, and the scale on
    which documents are scored."""

    def __init__(self):
        self.weights = np.zeros(3 * MEASURES + 8)
        self.agree = 0.5
        self.scale = np.array([4.0, 0.5])

    def quality(self, features: np.ndarray, length: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good."""
        good = _sigmoid(forward_backward(features @ self.weights, offsets, self.agree)[2])
        weight = length + 1.0
        return np.add.reduceat(good * weight, offsets[:-1]) / np.add.reduceat(weight, offsets[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            mean = self.quality(*line_features(data, offsets))
            out.append(_sigmoid(self.scale[0] * (mean - self.scale[1]) + np.log(THRESHOLD / (1 - THRESHOLD))))
        return np.concatenate(out)

    def train(self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.1,
              decay: float = 1e-3) -> None:
        """Maximum likelihood of the label sequences, in which each line has its
        document's label, by Adam. Texts and classes weigh alike."""
        sizes = np.diff(offsets)
        share = np.bincount(labels, minlength=2) / len(labels)
        weight = np.repeat(0.5 / share[labels] / len(labels) / sizes, sizes)
        y = np.repeat(labels, sizes)
        inner = np.ones(len(y), bool)
        inner[offsets[:-1]] = False
        parameters, m, v = np.append(self.weights, self.agree), 0.0, 0.0
        for step in range(1, steps + 1):
            evidence = features @ parameters[:-1]
            before, after, odds = forward_backward(evidence, offsets, parameters[-1])
            here = np.flatnonzero(inner)
            left, right = (before + evidence)[here - 1], (after + evidence)[here]
            same = np.logaddexp(left + right, 0) + parameters[-1] - np.logaddexp(left, right)
            gradient = np.append(features.T @ (weight * (_sigmoid(odds) - y)),
                                 (weight[here] * (_sigmoid(same) - 1)).sum()) + decay * parameters
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
            parameters -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            parameters[-1] = np.clip(parameters[-1], 0, 2)
        self.weights, self.agree = parameters[:-1], float(parameters[-1])


def fit_line_quality(texts: list[str], labels: list[int]) -> LineQualityModel:
    """A field fitted to the documents, scored so that the threshold separates the
    classes best. With one class only, every text scores alike."""
    model, y = LineQualityModel(), np.array(labels, np.int64)
    if len(np.unique(y)) < 2:
        return model
    parts, lengths, offsets = [], [], [np.zeros(1, np.int64)]
    for _, data, text_offsets in text_slices(pa.array(texts, pa.large_string())):
        features, length, own = line_features(data, text_offsets)
        parts.append(features)
        lengths.append(length)
        offsets.append(own[1:] + offsets[-1][-1])
    features, length, offsets = np.concatenate(parts), np.concatenate(lengths), np.concatenate(offsets)
    model.train(features, offsets, y)
    mean = model.quality(features, length, offsets)
    order = np.argsort(mean, kind="stable")
    good = y[order]
    errors = np.concatenate([[0], np.cumsum(good)]) / good.sum() + np.concatenate(
        [np.cumsum((1 - good)[::-1])[::-1], [0]]) / (1 - good).sum()
    k = min(max(int(errors.argmin()), 1), len(y) - 1)
    model.scale = np.array([8.0, (mean[order[k - 1]] + mean[order[k]]) / 2])
    return model


def quality_score(spark: SparkSession, model: LineQualityModel, text: str = "text") -> Column:
    """The quality of a text column as an expression."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(F.col(text))


def score_documents(docs: DataFrame, model: LineQualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, held_out, score, predicted. Null and empty texts
    count as one empty line; repeated rows score alike; other columns are ignored."""
    scored = docs.select(key, in_fold(key, 4, 2).alias("held_out"),
                         quality_score(docs.sparkSession, model, text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Quality scores of all documents by a field fitted to labelled ones outside the
    held-out quarter."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 4, 2))
    return score_documents(docs, fit_line_quality(*labelled_texts(docs, labels, "quality", rows_per_class)))
