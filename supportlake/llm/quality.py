"""A document quality score learnt from preferences between pairs of documents.

The model is Bradley and Terry's: the chance that a reader prefers document a to b is the logistic function of the difference of their scores.
A score is linear in features of the text, so fitting is logistic regression on feature differences.  Labelled documents give the pairs: a good
one is preferred to a bad one.  Where to accept follows from the scores of all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.ranks import with_position

#: Classes of characters whose shares and neighbourhoods describe how a text is written.
CLASSES = {"lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t\r\v\f", "line end": "\n",
           "stop": ".", "comma": ",;:", "mark": "!?", "quote": "'\"`", "bracket": "()[]{}<>", "bar": "|\\/_", "symbol": "#$%&*+-=@^~"}


def class_table() -> np.ndarray:
    """The class of each byte of UTF-8 text; bytes of other letters have a class of their own, other control bytes another."""
    table = np.full(256, len(CLASSES) + 1, np.uint8)
    table[128:] = len(CLASSES)
    for i, members in enumerate(CLASSES.values()):
        table[list(members.encode())] = i
    return table


#: Ranges of scores between which the threshold is sought.
BINS = 10_000
KINDS = len(CLASSES) + 2
TABLE = class_table()
FEATURES = KINDS * KINDS + KINDS + 5


def features(text: str | None) -> np.ndarray:
    """Shares of character classes and of pairs of neighbours, word length, length, and how much repeats."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES)
    out[-1] = not data
    if not data:
        return out
    kinds = TABLE[np.frombuffer(data, np.uint8)]
    single = np.bincount(kinds, minlength=KINDS)
    pairs = np.zeros(KINDS * KINDS)
    for at in range(0, len(kinds), 1 << 20):
        part = kinds[at:at + (1 << 20) + 1].astype(np.int16)
        pairs += np.bincount(part[:-1] * KINDS + part[1:], minlength=KINDS * KINDS)
    out[:KINDS] = np.sqrt(single / len(kinds))
    out[KINDS:KINDS + len(pairs)] = np.sqrt(pairs / len(kinds))
    words, lines = data.split(), data.split(b"\n")
    out[-5:-1] = math.log1p(len(words)) / 10, len(data) / (len(words) + 1) / 20, len({*words}) / (len(words) + 1), len({*lines}) / len(lines)
    return out


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    threshold: float  # of the linear score
    accept: float  # what score the threshold gets

    def scores(self, texts: pd.Series) -> np.ndarray:
        linear = np.array([features(t) @ self.weights for t in texts]).reshape(-1)
        return 1 / (1 + np.exp(-np.clip(linear - self.threshold + math.log(self.accept / (1 - self.accept)), -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, key: str, accept: float = 0.3, pairs: int = 20_000, ridge: float = 1e-4, seed: int = 0) -> Model:
    """Learn from the ``text`` of ``docs`` and the ``label`` (1 good, 0 bad; other rows don't count) of ``labels`` with the same ``key``.

    Every labelled document is in at least one pair; where that makes fewer than ``pairs``, each meets more partners.
    ``accept`` is the score at which a document counts as good; the linear score that gets it is the one that best
    parts all labelled documents.  With only one label present, or none, every document gets a score above it.
    """
    @F.pandas_udf("array<float>")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float32), na_action=None)

    # described before the join, which then moves the features and not the texts
    known = docs.select(key, describe("text").alias("x")).join(labels.where("label IN (0, 1)").select(key, "label"), key)
    described = known.select("label", F.xxhash64(F.lit(seed), key).alias("order"), "x")
    rows = with_position(described, ["label"], F.shiftright("order", 50), [F.col("order")], "at").persist(StorageLevel.DISK_ONLY)
    try:
        sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return Model(np.zeros(FEATURES), -1.0, accept)
        weights = preferences(rows, sizes, pairs, ridge)
        return Model(weights, best_threshold(rows, sizes, weights), accept)
    finally:
        rows.unpersist()


def preferences(rows: DataFrame, sizes: dict[int, int], pairs: int, ridge: float) -> np.ndarray:
    """Weights that explain why the good document of each pair is preferred; ``at`` numbers the rows of each label."""
    most = max(sizes.values())
    times = min(*sizes.values(), math.ceil(pairs / most))
    met = rows.sparkSession.range(most).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
    good, bad = (rows.where(F.col("label") == label).select(F.col("at").alias(f"{name}_at"), F.col("x").alias(name)) for label, name in ((1, "good"), (0, "bad")))
    both = (met.join(good, F.col("id") % sizes[1] == F.col("good_at"))
            .join(bad, (F.col("id") + F.col("turn")) % sizes[0] == F.col("bad_at")))
    # half of the pairs are turned round, as a classifier wants both outcomes
    preferred = (F.col("id") + F.col("turn") + 1) % 2
    difference = F.zip_with("good", "bad", lambda a, b: (a.cast("double") - b) * (2 * preferred - 1))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=ridge).fit(
        both.select(array_to_vector(difference).alias("features"), preferred.cast("double").alias("label")))
    return model.coefficients.toArray()


def best_threshold(rows: DataFrame, sizes: dict[int, int], weights: np.ndarray) -> float:
    """The linear score that parts good from bad documents best, halfway between its neighbours.  All documents are counted, in ``BINS`` equal ranges of scores."""
    @F.pandas_udf("double")
    def linear(x: pd.Series) -> pd.Series:
        return pd.Series([float(np.asarray(row, np.float64) @ weights) for row in x], dtype=float)

    scored = rows.select("label", linear("x").alias("score"))
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    at = F.floor((F.col("score") - low) * (BINS / ((high - low) or 1.0)))
    bins = (scored.groupBy(at.alias("bin")).agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"),
                                                F.min("score").alias("least"), F.max("score").alias("most")).toPandas().sort_values("bin"))
    good, bad = bins["good"].to_numpy(), bins["bad"].to_numpy()
    right = (sizes[1] - good.cumsum() + good) / sizes[1] + (bad.cumsum() - bad) / sizes[0]  # if all from this bin on are taken as good
    best = np.flatnonzero(np.isclose(right, right.max()))
    cut = best[len(best) // 2]
    return float((bins["most"].iloc[cut - 1] if cut else bins["least"].iloc[0]) + bins["least"].iloc[cut]) / 2


def score(text: Column, model: Model) -> Column:
    """Quality from 0 to 1 of whole texts; null counts as empty.  ``model.accept`` or more counts as good."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return quality(text)
