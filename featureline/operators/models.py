"""Model training, tuning and scoring on MLlib.

Tabular inputs go through :class:`TabularEncoder`, which is fitted on
training rows only (median fill, optional Yeo-Johnson and standardization,
one-hot over training categories) and stores its constants so that serving
rows replay exactly the same transform. Estimators are MLlib's; models are
saved with MLlib persistence under the shared folder and reloaded.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import Imputer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featureline.operators.cleaning import quantile_constants
from featureline.operators.evaluation import regression_metrics, roc_auc, roc_auc_by
from featureline.operators.transforms import fit_categories, fit_yeo_johnson, yeo_johnson_expr
from featureline.session import shared_path
from featureline.sources.tables import load_table, spread


@dataclass
class TabularEncoder:
    """Numeric columns: train-median fill, then optionally Yeo-Johnson and
    standardization with train constants. String columns: one 0/1 column per
    training category (unseen and null give all zeros). ``features`` lists
    the encoded column names in order."""

    numeric: list[str]
    categorical: list[str]
    power: bool = False
    standardize: bool = False
    params: dict = field(default_factory=dict)

    def fit(self, train: DataFrame) -> "TabularEncoder":
        train = train.select(*dict.fromkeys([*self.numeric, *self.categorical])).cache()  # each constant takes a pass or two
        medians = quantile_constants(train, self.numeric, 0.5) if self.numeric else {}
        filled = train.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in self.numeric])
        lambdas = fit_yeo_johnson(filled, self.numeric) if self.power and self.numeric else {}
        moments = {}
        if self.standardize and self.numeric:
            exprs = {c: yeo_johnson_expr(c, lambdas[c]) if c in lambdas else F.col(c).cast("double")
                     for c in self.numeric}
            row = filled.agg(*[x for c, e in exprs.items()
                               for x in (F.avg(e).alias(f"m_{c}"), F.stddev_pop(e).alias(f"s_{c}"))]).first()
            moments = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in self.numeric}
        categories = {c: fit_categories(train, c) for c in self.categorical}
        train.unpersist()
        self.params = {"medians": medians, "lambdas": lambdas, "moments": moments, "categories": categories}
        return self

    @property
    def features(self) -> list[str]:
        cats = self.params["categories"]
        return list(self.numeric) + [f"{c}={v}" for c in self.categorical for v in cats[c]]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        p = self.params
        cols = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(p["medians"][c]))
            if c in p["lambdas"]:
                x = yeo_johnson_expr(x, p["lambdas"][c])
            if c in p["moments"]:
                mean, std = p["moments"][c]
                x = (x - F.lit(mean)) / F.lit(std) if std else F.lit(0.0)
            cols.append(x.alias(c))
        for c in self.categorical:
            for v in p["categories"][c]:
                cols.append(F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0))
                            .alias(f"{c}={v}"))
        return df.select(*keep, *cols)

    def vectors(self, df: DataFrame, keep: Sequence[str] = (), name: str = "features") -> DataFrame:
        enc = self.transform(df, keep)
        kept = enc.columns[:len(keep)]
        return VectorAssembler(inputCols=self.features, outputCol=name, handleInvalid="keep").transform(
            enc).select(*kept, name)

    def save(self, spark: SparkSession, path: str) -> str:
        doc = json.dumps({"numeric": self.numeric, "categorical": self.categorical, "power": self.power,
                          "standardize": self.standardize, "params": self.params})
        spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.mode("overwrite").json(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularEncoder":
        d = json.loads(spark.read.schema("doc string").json(path).first()["doc"])
        params = d["params"]
        params["moments"] = {k: tuple(v) for k, v in params["moments"].items()}
        return cls(d["numeric"], d["categorical"], d["power"], d["standardize"], params)


def classifier(kind: str, label: str = "label", features: str = "features", n_features: int | None = None,
               n_rows: int | None = None, seed: int = 42, **kw):
    """An MLlib classifier by name: logistic (C, penalty), tree, forest_gini,
    forest_entropy, boosted (validation column for early stopping), mlp."""
    if kind == "logistic":
        c = kw.get("C", 1.0)
        l1 = kw.get("penalty", "l2") == "l1"
        return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (c * max(1, n_rows or 1)),
                                  elasticNetParam=1.0 if l1 else 0.0, standardization=False, maxIter=200, tol=1e-7)
    if kind == "tree":
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=kw.get("max_depth", 5), seed=seed)
    if kind in ("forest_gini", "forest_entropy", "forest"):
        # Rows remember their node in each tree; else every level walks them down from the roots again.
        return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=kw.get("trees", 100),
                                      maxDepth=kw.get("max_depth", 10), impurity="entropy" if kind == "forest_entropy"
                                      else "gini", minInfoGain=kw.get("min_info_gain", 0.0), cacheNodeIds=True, seed=seed)
    if kind == "boosted":
        gbt = GBTClassifier(featuresCol=features, labelCol=label, maxIter=kw.get("rounds", 100),
                            stepSize=kw.get("rate", 0.1), maxDepth=kw.get("max_depth", 3), seed=seed)
        return gbt.setValidationIndicatorCol(kw["validation"]) if kw.get("validation") else gbt
    if kind == "mlp":
        hidden = kw.get("hidden", 16)
        return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=[n_features, hidden, 2],
                                              maxIter=kw.get("max_iter", 300), seed=seed)
    raise ValueError(f"unknown classifier {kind}")


def boost_classes(rows: DataFrame, n_classes: int, training: str = "is_train", label: str = "label", features: str = "features",
                  rounds: int = 5, rate: float = 0.1, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """Boosted trees over several classes: adds ``scores``, one log-odds value per class
    0, 1, ... of ``label``. Trees see only the rows that ``training`` marks; all are scored.

    Each round fits one regression tree per class to the Newton step of the softmax loss,
    (is class - p) / (p (1 - p)), weighted by p (1 - p), which makes a leaf's mean its best
    value. Rounds are stored, so a lost executor costs one of them."""
    spark = rows.sparkSession
    scored = rows.withColumn("scores", F.array(*[F.lit(0.0)] * n_classes))
    for _ in range(rounds):
        top = F.array_max("scores")
        powers = F.transform("scores", lambda s: F.exp(s - top))
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        steps = scored.withColumn("_p", F.transform(powers, lambda e: e / total))
        for k in range(n_classes):
            p = F.col("_p")[k]
            steps = steps.withColumn(f"_weight{k}", F.greatest(p * (1 - p), F.lit(1e-6))).withColumn(
                f"_step{k}", ((F.col(label) == k).cast("double") - p) / F.col(f"_weight{k}"))
        steps = load_table(steps.drop("_p"), shared_path(spark, "boosting"))
        fitted = fit_many([DecisionTreeRegressor(featuresCol=features, labelCol=f"_step{k}", weightCol=f"_weight{k}", maxDepth=max_depth,
                                                 predictionCol=f"_tree{k}", seed=seed) for k in range(n_classes)],
                          steps.where(F.col(training)), n_classes)
        for tree in fitted:
            steps = tree.transform(steps)
        scored = steps.select(*rows.columns, F.array(*[F.col("scores")[k] + rate * F.col(f"_tree{k}") for k in range(n_classes)]).alias("scores"))
    return scored


def save_regressor(train: DataFrame, target: str, features: list[str], path: str, trees: int = 100, max_depth: int = 10,
                   seed: int = 42) -> None:
    """Trains a forest on the rows that have ``target`` and saves it under ``path`` with the
    means that nulls take. Features without any value are left out. A target that is missing
    or not numeric, and an input without a row to learn from, raise an error."""
    kinds = {f.name: f.dataType for f in train.schema}
    if not isinstance(kinds.get(target), NumericType):
        raise ValueError(f"the target {target!r} must be a numeric column")
    rows = train.where(F.col(target).isNotNull())
    filled = rows.agg(*[F.count(c).alias(c) for c in features]).first()
    known = [c for c in features if filled[c]]
    if not known:
        raise ValueError("no row with a target and a feature to learn from")
    means = [f"{c}_filled" for c in known]
    stages = [Imputer(inputCols=known, outputCols=means), VectorAssembler(inputCols=means, outputCol="features"),
              RandomForestRegressor(labelCol=target, numTrees=trees, maxDepth=max_depth, seed=seed)]
    Pipeline(stages=stages).fit(rows).write().overwrite().save(path)


def positive_score(scored: DataFrame, name: str = "score") -> DataFrame:
    """Adds the positive-class probability of an MLlib classifier's output."""
    return scored.withColumn(name, vector_to_array("probability").getItem(1))


def held_out_metrics(scored: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> dict:
    """Exact ROC AUC of the score and accuracy of ``score >= threshold``. Rows are scored once."""
    scored = scored.select(label, score).cache()
    auc = roc_auc(scored, label, score).first()["auc"]
    acc = scored.agg(F.avg(_is_right(label, score, threshold))).first()[0]
    scored.unpersist()
    return {"roc_auc": float(auc), "accuracy": float(acc)}


def _is_right(label: str, score: str, threshold: float) -> Column:
    return ((F.col(score) >= threshold).cast("int") == F.col(label)).cast("double")


def compare_models(models: Sequence, test: DataFrame, label: str = "label", threshold: float = 0.5) -> list[dict]:
    """The :func:`held_out_metrics` of each classifier. One pass over ``test`` scores its rows
    by all of them. The AUC is None where ``test`` has a single class."""
    scored = test
    for i, m in enumerate(models):
        scored = m.transform(scored, {m.rawPredictionCol: "", m.predictionCol: "", m.probabilityCol: f"_model{i}"})
    scores = F.array(*[vector_to_array(f"_model{i}").getItem(1) for i in range(len(models))])
    scored = scored.select(label, scores.alias("_scores")).cache()
    each = scored.select(label, F.posexplode("_scores").alias("model", "score"))
    auc = {r["model"]: r["auc"] for r in roc_auc_by(each, "model", label, "score").collect()}
    right = {r["model"]: r["share"] for r in each.groupBy("model").agg(F.avg(_is_right(label, "score", threshold)).alias("share")).collect()}
    scored.unpersist()
    return [{"roc_auc": auc[i], "accuracy": right[i]} for i in range(len(models))]


def fit_many(estimators: Sequence, train: DataFrame, parallelism: int = 4) -> list:
    """Fits several estimators on one cached training frame, several at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda e: e.fit(train), estimators))


def regressors(label: str = "label", features: str = "features", seed: int = 42) -> dict:
    return {
        "forest": RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=50, maxDepth=8, seed=seed),
        "linear": LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, solver="normal"),
        "elastic_net": LinearRegression(featuresCol=features, labelCol=label, regParam=0.5, elasticNetParam=0.5,
                                        standardization=True, maxIter=500),
    }


def regression_report(model, test: DataFrame, label: str = "label") -> dict:
    row = regression_metrics(model.transform(test), label, "prediction").first()
    return {k: float(row[k]) for k in ("mse", "rmse", "mae", "r2")}


def importances(model, names: Sequence[str]) -> dict[str, float]:
    vec = model.featureImportances.toArray()
    return {n: float(vec[i]) for i, n in enumerate(names)}


def recursive_elimination(train: DataFrame, names: Sequence[str], label: str, keep: int, trees: int = 50,
                          max_depth: int = 6, seed: int = 42) -> dict[str, int | None]:
    """Refits a forest and drops the least important feature (ties by name)
    each round until ``keep`` remain; returns each feature's removal round.
    Shallow trees keep impurity importance from favouring continuous columns
    only because they offer more split points than one-hot columns. ``train`` is read once; each
    round takes its features from the stored vectors."""
    remaining, place = list(names), {n: i for i, n in enumerate(names)}
    vectors = VectorAssembler(inputCols=remaining, outputCol="_all").transform(train).select(label, "_all").cache()
    removed: dict[str, int | None] = {n: None for n in names}
    round_no = 0
    while len(remaining) > keep:
        round_no += 1
        data = VectorSlicer(inputCol="_all", outputCol="features", indices=[place[n] for n in remaining]).transform(vectors)
        model = classifier("forest_gini", label, trees=trees, max_depth=max_depth, seed=seed).fit(data)
        imp = importances(model, remaining)
        weakest = min(remaining, key=lambda n: (imp[n], n))
        removed[weakest] = round_no
        remaining.remove(weakest)
    vectors.unpersist()
    return removed


# ---------------------------------------------------------------- k-means sweep
def _seed_centres(sample: np.ndarray, k: int, rng: np.random.Generator, init: str) -> np.ndarray:
    """k starting centres from the sample: uniform distinct points, or
    k-means++ (each next centre drawn with probability proportional to its
    squared distance from the centres chosen so far)."""
    k = min(k, len(sample))
    if init == "random":
        return sample[rng.choice(len(sample), size=k, replace=False)].copy()
    chosen = [sample[rng.integers(len(sample))]]
    d2 = ((sample - chosen[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = d2.sum()
        nxt = sample[rng.choice(len(sample), p=d2 / total)] if total > 0 else sample[rng.integers(len(sample))]
        chosen.append(nxt)
        d2 = np.minimum(d2, ((sample - nxt) ** 2).sum(axis=1))
    return np.array(chosen, dtype=float)


def kmeans_sweep(df: DataFrame, cols: Sequence[str], ks: Sequence[int], starts: int = 10, iters: int = 60,
                 seed: int = 42, sample_rows: int = 5000,
                 init: str = "k-means++") -> tuple[dict[int, float], dict[int, np.ndarray]]:
    """Random-start k-means for every k and start at once.

    Each Lloyd iteration is one pass over the points: ``mapInPandas`` assigns
    every point to its nearest centre under every (k, start) configuration
    that still moves and emits one partial sum per task and (configuration,
    cluster); a grouped sum gives the new centres. Only centres (bounded by the configurations, not by the
    data) reach the driver. Each start draws its centres with a seeded
    generator from a bounded sample of the points (k-means++ or uniform);
    a k whose best SSE is above that of k - 1 also gets a warm start from the
    k - 1 solution. Returns the lowest SSE per k and its centres; an empty
    cluster keeps its centre.
    """
    cols = list(cols)
    pts = spread(df.select(*[F.col(c).cast("double").alias(c) for c in cols])).cache()
    n = pts.count()
    sample = np.array(pts.sample(False, min(1.0, sample_rows / max(n, 1)), seed=seed).collect(), dtype=float)
    rng = np.random.default_rng(seed)
    configs = [(k, s) for k in ks for s in range(starts)]
    centers = {}
    for k, s in configs:
        centers[(k, s)] = _seed_centres(sample, k, rng, init)
    spark = df.sparkSession
    schema = "cfg int, cluster int, n long, sse double, " + ", ".join(f"s{i} double" for i in range(len(cols)))

    def one_pass(current: dict, measured: bool = False) -> dict:
        keys = list(current)
        bc = spark.sparkContext.broadcast([current[k] for k in keys])

        def partial(batches):
            # Self-contained: runs in Python workers that need not import this package.
            cs = bc.value
            # |p - c|^2 without |p|^2, which is the same for all centres of a point, is one product.
            planes = [np.hstack([-2.0 * c, (c * c).sum(axis=1)[:, None]]).T for c in cs]
            sums = [np.zeros((len(cols) + 2, len(c))) for c in cs]
            for batch in batches:
                p = batch[cols].to_numpy(dtype=float)
                p1, axes = np.hstack([p, np.ones((len(p), 1))]), np.ascontiguousarray(p.T)
                for c, plane, total in zip(cs, planes, sums):
                    idx = (p1 @ plane).argmin(axis=1)
                    total[0] += np.bincount(idx, minlength=len(c))
                    if measured:
                        total[1] += np.bincount(idx, weights=((p - c[idx]) ** 2).sum(axis=1), minlength=len(c))
                    for d, axis in enumerate(axes):
                        total[d + 2] += np.bincount(idx, weights=axis, minlength=len(c))
            sizes, found = [len(c) for c in cs], np.hstack(sums)
            frame = pd.DataFrame({"cfg": np.repeat(np.arange(len(cs)), sizes), "cluster": np.concatenate([np.arange(k) for k in sizes]),
                                  "n": found[0].astype(int), "sse": found[1], **{f"s{d}": found[d + 2] for d in range(len(cols))}})
            yield frame[frame["n"] > 0]
        sums = pts.mapInPandas(partial, schema).groupBy("cfg", "cluster").agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(cols))])
        got = sums.collect()
        bc.unpersist()
        out = {k: (current[k].copy(), 0.0) for k in keys}
        for r in got:
            key = keys[r["cfg"]]
            c, sse = out[key]
            c[r["cluster"]] = np.array([r[f"s{i}"] for i in range(len(cols))]) / r["n"]
            out[key] = (c, sse + r["sse"])
        return out

    def lloyd(start: dict) -> dict:
        """Runs all configurations to convergence; returns (centres, SSE) each."""
        cur, moving = dict(start), dict(start)
        for _ in range(iters):
            step = one_pass(moving)
            cur |= {k: v[0] for k, v in step.items()}
            moving = {k: v[0] for k, v in step.items() if float(np.abs(v[0] - moving[k]).max()) >= 1e-7}
            if not moving:
                break
        final = one_pass(cur, measured=True)
        # The SSE of a pass is measured against the centres it started from.
        return {k: (cur[k], final[k][1]) for k in cur}

    best_sse, best_centers = {}, {}
    for (k, s), (c, sse) in lloyd(centers).items():
        if k not in best_sse or sse < best_sse[k]:
            best_sse[k], best_centers[k] = sse, c
    # Adding a centre can only lower the optimum, so a k whose SSE exceeds
    # that of k - 1 gets one more start: the k - 1 solution plus the sample
    # point farthest from it. All such starts run together.
    ordered = sorted(best_sse)
    for round_no in range(3):
        repairs = {}
        for a, b in zip(ordered, ordered[1:]):
            if best_sse[b] > best_sse[a] and b == a + 1:
                base = best_centers[a]
                far = sample[int(((sample[:, None, :] - base[None, :, :]) ** 2).sum(axis=2).min(axis=1).argmax())]
                repairs[(b, starts + round_no)] = np.vstack([base, far])
        if not repairs:
            break
        for (k, _), (c, sse) in lloyd(repairs).items():
            if sse < best_sse[k]:
                best_sse[k], best_centers[k] = sse, c
    pts.unpersist()
    return best_sse, best_centers


def knee(ks: Sequence[int], sse: Sequence[float]) -> int:
    """The k farthest below the chord from the first to the last point, with
    both axes scaled to [0, 1]."""
    x = np.array(ks, dtype=float)
    y = np.array(sse, dtype=float)
    xn = (x - x[0]) / (x[-1] - x[0]) if x[-1] != x[0] else np.zeros_like(x)
    yn = (y - y.min()) / (y.max() - y.min()) if y.max() != y.min() else np.zeros_like(y)
    chord = yn[0] + (yn[-1] - yn[0]) * xn
    return int(ks[int(np.argmax(chord - yn))])


def total_sum_of_squares(df: DataFrame, cols: Sequence[str]) -> float:
    row = df.agg(*[(F.var_pop(c) * F.count(c)).alias(c) for c in cols]).first()
    return float(sum(row[c] for c in cols))


def log_uniform(u: float, lo_exp: float, hi_exp: float) -> float:
    return math.pow(10.0, lo_exp + (hi_exp - lo_exp) * u)
