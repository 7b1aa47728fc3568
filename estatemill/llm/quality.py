"""Text quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text train a small neural network on surface measures
of a text; no document labelled bad is ever used.  The risk of calling a bad text good can't be
measured without bad examples, so it is estimated as the unlabelled risk minus the share that good
texts have in it; where that difference falls below zero the network has begun to memorise, and the
step is taken back instead.  The share of good texts is estimated from the same two sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.llm.sampling import document_sample, labelled_documents
from estatemill.sources.tables import stored, table_path

MEASURES = 11
MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"])


def measures(text: str | None) -> list[float]:
    """Surface measures of a whole text: size, repetition, and shares of kinds of characters."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = max(len(words), 1)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    upper, lower, digits = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    return [
        float(np.log1p(len(words))),
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(data) / n / 10,
        upper / max(upper + lower, 1),
        digits / size * 10,
        (seen[46] + seen[44]) / n,
        seen[MARKS].sum() / n,
        seen[MARKS].max() / n,
        seen[10] / n * 10,
        float(seen[128:].sum() / size),
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray  # measures and a constant -> hidden units
    output: np.ndarray  # hidden units and a constant -> log-odds of a good text

    def raw(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((np.atleast_2d(x) - self.mean) / self.scale, -5, 5)
        return np.c_[np.tanh(np.c_[z, np.ones(len(z))] @ self.hidden), np.ones(len(z))] @ self.output

    def score(self, text: str | None) -> float:
        return float(_sigmoid(self.raw(measures(text))[0]))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, steps: int = 800, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss (Adam steps on whole samples)."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    model = QualityModel(mean, scale, rng.normal(0, 0.3, (good.shape[1] + 1, units)), np.append(rng.normal(0, 0.3, units), 0.0))
    x = np.clip((np.r_[good, unlabelled] - mean) / scale, -5, 5)
    x = np.c_[x, np.ones(len(x))]
    p = len(good)
    moments = [np.zeros_like(w) for w in (model.hidden, model.output) for _ in range(2)]
    for step in range(1, steps + 1):
        h = np.c_[np.tanh(x @ model.hidden), np.ones(len(x))]
        odds = h @ model.output
        called_good, loss_if_bad = _sigmoid(odds), np.logaddexp(0, odds)
        bad_risk = loss_if_bad[p:].mean() - prior * loss_if_bad[:p].mean()
        pull = np.r_[-prior * called_good[:p] / p, called_good[p:] / (len(x) - p)]
        if bad_risk >= 0:
            pull[:p] -= prior * (1 - called_good[:p]) / p
        else:
            pull = -pull
        grads = x.T @ ((pull[:, None] * model.output[:-1]) * (1 - h[:, :-1] ** 2)) + 1e-4 * model.hidden, h.T @ pull
        for i, (weights, grad) in enumerate(zip((model.hidden, model.output), grads, strict=True)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * grad
            moments[2 * i + 1] = 0.999 * moments[2 * i + 1] + 0.001 * grad**2
            weights -= rate * (moments[2 * i] / (1 - 0.9**step)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.999**step)) + 1e-8)
    return model


def share_of_good(good: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good texts in unlabelled ones, from the scores of both.

    Above any score, unlabelled texts are at least as frequent as the good ones among them.  The
    ratio of both frequencies is therefore never below the share sought, and closest to it where
    hardly any bad text scores as high.  That place is chosen by an upper bound of the ratio, which
    holds but for ``doubt``, so that the few highest scores don't decide.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    at = np.unique(good)
    above_good, above = (1 - np.searchsorted(scores, at) / len(scores) for scores in (good, unlabelled))
    slack = sum(np.sqrt(np.log(4 / doubt) / 2 / len(scores)) for scores in (good, unlabelled))
    best = np.argmin((above + slack) / above_good)
    return float(np.clip(above[best] / above_good[best], 0.01, 0.99))


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    return add_columns(docs, text, "measures array<double>", lambda: lambda texts: ([measures(t) for t in texts],), keep)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", trusted: int = 2000, unlabelled: int = 4000) -> QualityModel:
    """Train on about ``trusted`` documents labelled 1 and ``unlabelled`` ones drawn from all of ``docs``.

    The second sample takes no notice of labels.  One half of both samples trains a first network, and
    its scores of the other half tell the share of good texts.  With fewer than two documents in either
    sample every text scores one half.
    """
    good = measure(labelled_documents(docs, labels.filter(F.col(label) == 1), label, trusted), [])
    web = measure(document_sample(docs, unlabelled), [])
    both = stored(good.withColumn("trusted", F.lit(True)).union(web.withColumn("trusted", F.lit(False))), "quality-sample")
    rows = both.orderBy(F.xxhash64("measures"), "trusted").collect()
    p, u = (np.array([r["measures"] for r in rows if r["trusted"] == t]).reshape(-1, MEASURES) for t in (True, False))
    if min(len(p), len(u)) < 2:
        return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros((MEASURES + 1, 1)), np.zeros(2))
    first = train(p[::2], u[::2], 0.5)
    return train(p, u, share_of_good(first.raw(p[1::2]), first.raw(u[1::2])))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.  A null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        known = QualityModel(**shared.value)
        return lambda texts: ([known.score(t) for t in texts],)

    return add_columns(docs, text, "score double", start, keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the good ones among four fifths of them."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.filter(~held_out))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
