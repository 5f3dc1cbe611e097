"""Toxicity of whole texts by a small convolutional network.

Each word has an embedding that is the sum of two hashed rows, so that a rare
word rarely looks like a toxic one. Filters over one, two and three words slide
over the text, the strongest response of each filter is kept, and a logistic
layer weighs these. Training is plain NumPy on a bounded sample of labelled
documents; scoring runs where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from featureline.llm.labelled import in_fold, labelled_documents
from featureline.llm.words import release_memory, split_words, text_slices
from featureline.sources.tables import read_table

THRESHOLD = 0.7
ROWS_PER_CLASS = 4000
BUCKETS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
# Common words by which a text shows its language.
LANGUAGE_WORDS = {
    "en": "the of and to in is that for it with as was on be by this are from at not",
    "de": "der die und das den von zu mit ist im nicht ein eine des auf für sich dem auch als",
    "fr": "le les et des un une est dans que qui pour sur pas du au par avec ce il plus",
    "es": "el los y las un una es en que por con para se su al lo como más del no",
}


def _arrow(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


class ToxicityModel:
    """Weights of the network and the threshold of each language."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embedding = [draw.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32) for _ in range(2)]
        self.filters = [draw.normal(0, 0.1, (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = draw.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(LANGUAGE_WORDS) + 1)
        self.languages = np.zeros(BUCKETS, np.uint8)
        for code, words in enumerate(LANGUAGE_WORDS.values(), 1):
            self.languages[self.encode(_arrow([words])).__next__()[1][0][:-2]] = code

    @staticmethod
    def encode(texts: pa.Array) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray], np.ndarray]]:
        """Two bucket numbers of each word with two empty words after each text, and
        the offsets of the texts. Bucket 0 is the empty word."""
        for first, data, offsets in text_slices(texts):
            words = split_words(data, offsets, lower=True, punctuation=False)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
            pair = []
            for shift in (0, 32):
                codes = np.zeros(len(words.hashes) + 2 * (len(offsets) - 1), np.int64)
                codes[np.arange(len(text)) + 2 * text] = (words.hashes >> np.uint64(shift)) % np.uint64(BUCKETS - 1) + np.uint64(1)
                pair.append(codes)
            yield first, tuple(pair), words.offsets + 2 * np.arange(len(offsets))

    def responses(self, codes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of the words, and each filter's response at each word."""
        x = self.embedding[0][codes[0]] + self.embedding[1][codes[1]]
        x[codes[0] == 0] = 0
        out = []
        for filters in self.filters:
            total = x @ filters[0]
            for j in range(1, len(filters)):
                total[:-j] += x[j:] @ filters[j]
            out.append(total)
        return x, np.concatenate(out, axis=1)

    def logits(self, codes: tuple[np.ndarray, np.ndarray], offsets: np.ndarray) -> np.ndarray:
        strongest = np.maximum.reduceat(self.responses(codes)[1], offsets[:-1], axis=0)
        return np.tanh(strongest + self.bias) @ self.weights + self.offset[0]

    def language(self, codes: tuple[np.ndarray, np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """The language that most common words of each text belong to; 0 if none."""
        own = self.languages[codes[0]]
        counts = np.stack([np.add.reduceat(own == k, offsets[:-1], dtype=np.int64)
                           for k in range(1, len(LANGUAGE_WORDS) + 1)])
        return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0) + 1, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` is each language's own threshold. A text
        without words scores 0."""
        out = [np.zeros(0)]
        for _, codes, offsets in self.encode(texts):
            z = self.logits(codes, offsets) - self.thresholds[self.language(codes, offsets)]
            scores = 1 / (1 + np.exp(-np.clip(z, -30, 30) - np.log(THRESHOLD / (1 - THRESHOLD))))
            out.append(np.where(np.diff(offsets) > 2, scores, 0.0))
        return np.concatenate(out)

    def start_from_counts(self, encoded: list, labels: np.ndarray) -> None:
        """Sets the first place of the embeddings to each bucket's log odds, so that
        the strongest responses of a new model are already at telling words."""
        for table, which in zip(self.embedding, range(2)):
            seen = np.ones((2, BUCKETS), np.float32)
            for codes, label in zip(encoded, labels):
                seen[label][np.unique(codes[which])] += 1
            seen /= np.bincount(labels, minlength=2)[:, None] + 2
            table[:, 0] = np.log(seen[1] / seen[0]) / 2
        for filters in self.filters:
            filters[:, 0, 0] = 1 / len(filters)
        self.weights[::FILTERS] = 1

    def train(self, encoded: list, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.03,
              seed: int = 3) -> None:
        """Logistic loss, both classes weighted alike, by AdaGrad. Only the words
        that gave a filter its strongest response are changed."""
        draw = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=2) / max(len(labels), 1)
        tensors = [*self.embedding, *self.filters, self.bias, self.weights, self.offset]
        history = [np.full_like(t, 1e-2) for t in tensors]

        def step(i: int, where, gradient: np.ndarray) -> None:
            history[i][where] += gradient**2
            tensors[i][where] -= rate * gradient / np.sqrt(history[i][where])

        for _ in range(epochs):
            order = draw.permutation(len(encoded))
            for low in range(0, len(order), batch):
                rows = order[low:low + batch]
                codes = tuple(np.concatenate([encoded[i][k] for i in rows]) for k in range(2))
                offsets = np.concatenate([[0], np.cumsum([len(encoded[i][0]) for i in rows])])
                x, found = self.responses(codes)
                place = np.stack([found[a:b].argmax(axis=0) + a for a, b in zip(offsets[:-1], offsets[1:])])
                hidden = np.tanh(found[place, np.arange(found.shape[1])] + self.bias)
                z = hidden @ self.weights + self.offset[0]
                y = labels[rows]
                error = ((1 / (1 + np.exp(-z)) - y) * 0.5 / np.maximum(share[y], 1e-9) / len(rows)).astype(np.float32)
                pooled = error[:, None] * self.weights * (1 - hidden**2)
                touched, changes = [], []
                for w, filters in enumerate(self.filters):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    gradient = np.zeros_like(filters)
                    for j in range(len(filters)):
                        at = np.minimum(place[:, own] + j, len(x) - 1)
                        gradient[j] = np.einsum("rfd,rf->df", x[at], pooled[:, own])
                        touched.append(at.ravel())
                        changes.append((pooled[:, own, None] * filters[j].T).reshape(-1, SIZE))
                    step(2 + w, slice(None), gradient)
                touched, changes = np.concatenate(touched), np.concatenate(changes)
                for k in range(2):
                    buckets, back = np.unique(codes[k][touched], return_inverse=True)
                    gradient = np.zeros((len(buckets), SIZE), np.float32)
                    np.add.at(gradient, back, changes)
                    step(k, buckets, gradient)
                step(5, slice(None), pooled.sum(axis=0))
                step(6, slice(None), error @ hidden)
                step(7, slice(None), error.sum(keepdims=True))

    def calibrate(self, encoded: list, labels: np.ndarray, least: int = 30) -> None:
        """Gives each language the threshold that best separates the two classes among
        these documents; a language with few of either takes that of all."""
        def ends(codes):
            return np.array([0, len(codes[0])])

        z = np.array([self.logits(c, ends(c))[0] for c in encoded])
        language = np.array([self.language(c, ends(c))[0] for c in encoded])
        self.thresholds[:] = best_threshold(z, labels)
        for k in range(len(self.thresholds)):
            own = language == k
            if min(np.bincount(labels[own], minlength=2)) >= least:
                self.thresholds[k] = best_threshold(z[own], labels[own])


def best_threshold(z: np.ndarray, labels: np.ndarray, clean_weight: float = 3.0) -> float:
    """The middle of the gap at which the two error rates add up to least. A wrongly
    rejected clean text weighs more, as most texts are clean."""
    if not len(z) or labels.min() == labels.max():
        return 0.0
    order = np.argsort(z)
    z, y = z[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) / y.sum() + clean_weight * (
        np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]]) / (1 - y).sum())
    k = min(max(int(errors.argmin()), 1), len(z) - 1)
    return float((z[k - 1] + z[k]) / 2)


@F.arrow_udf(BinaryType())
def word_buckets(texts: pa.Array) -> pa.Array:
    """Both bucket numbers of every word of each text, as 32-bit integers."""
    return pa.array([np.stack([pair[a:b] for pair in codes]).astype(np.int32).tobytes()
                     for _, codes, offsets in ToxicityModel.encode(texts) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())


def fit_toxicity(encoded: list[np.ndarray], labels: list[int]) -> ToxicityModel:
    """Trains on the word buckets of four of five documents and sets the thresholds by
    the fifth. With one class only, every text scores below the threshold."""
    model, labels = ToxicityModel(), np.array(labels, np.int64)
    if len(np.unique(labels)) < 2:
        model.thresholds[:] = 30
        return model
    train = np.arange(len(labels)) % 5 > 0
    if len(np.unique(labels[train])) < 2 or len(np.unique(labels[~train])) < 2:
        train[:] = True
    held = ~train if not train.all() else train
    own = [encoded[i] for i in np.flatnonzero(train)]
    model.start_from_counts(own, labels[train])
    model.train(own, labels[train])
    model.calibrate([encoded[i] for i in np.flatnonzero(held)], labels[held])
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """The score of a text column as an expression."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(F.col(text))


def train_on_labels(spark: SparkSession, root: str, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """A model of the labelled documents outside the held-out third. Executors encode the
    texts, so that the driver holds eight bytes a word of a bounded number of them."""
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 3, 1))
    drawn = labelled_documents(read_table(spark, root, "documents"), labels, "toxic", rows_per_class)
    rows = sorted(drawn.select("id", "label", word_buckets("text")).collect())
    model = fit_toxicity([np.frombuffer(codes, np.int32).reshape(2, -1) for _, _, codes in rows], [label for _, label, _ in rows])
    del rows
    release_memory()
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, held_out, score, predicted. Null and empty texts
    score 0; repeated rows score alike; other columns are ignored."""
    scored = docs.select(key, in_fold(key, 3, 1).alias("held_out"),
                         toxicity_score(docs.sparkSession, model, text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, model, text) < THRESHOLD)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents by a model of the labelled ones."""
    return score_documents(read_table(spark, root, "documents"), train_on_labels(spark, root))
