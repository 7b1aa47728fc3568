"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text.  Both hold the same common words; one adds
the strings typical of toxic documents, the other those typical of ordinary ones.  Each window of
a text is compressed with both, and the bytes that the toxic dictionary saves tell how toxic the
window is.  A calibration on further labelled documents turns a document's savings into a
probability; the same documents decide, by cross-validation, how long windows are and what goes into
the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.llm.sampling import class_share, labelled_documents
from estatemill.sources.tables import stored, table_path

# Settings to choose from: bytes of a window, common words in both dictionaries, and the least share
# of a class's documents that a typical string occurs in.
WINDOW_BYTES = (64, 128)
COMMON_WORDS = (400, 1200)
LEAST_SHARES = (0.02, 0.05)
TYPICAL_BYTES = 2000
START_CHARS = (5, 10)  # strings are word beginnings of this many characters, the space before included
LEAST_RATIO = 4
LEAST_EVIDENCE = 25  # log-likelihood ratio


def compressor(common: list[str], typical: list[str], room: int) -> zstandard.ZstdCompressor:
    """Compressor whose dictionary ends in ``typical``, padded to ``room`` bytes.

    Equal room keeps the common words equally far away in both dictionaries, so a window without
    typical strings compresses to the same length.
    """
    content = " ".join(["", *reversed(common), ""]).encode() + "".join(reversed(typical)).encode().rjust(room) + b" "
    parameters = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=12, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return zstandard.ZstdCompressor(
        compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    )


def windows(text: str, size: int) -> list[bytes]:
    """A text in lower case, cut between words into pieces of just over ``size`` bytes."""
    out, piece, n = [], [b""], 0
    for word in text.lower().encode("utf-8", "surrogatepass").split():
        piece.append(word)
        n += len(word) + 1
        if n >= size:
            out.append(b" ".join([*piece, b""]))
            piece, n = [b""], 0
    return out + [b" ".join([*piece, b""])] if n else out


@dataclass
class ToxicityModel:
    common: list[str]
    toxic: list[str]
    ordinary: list[str]
    window: int = WINDOW_BYTES[0]
    mean: list[float] = field(default_factory=lambda: [0.0] * 5)
    scale: list[float] = field(default_factory=lambda: [1.0] * 5)
    weights: list[float] = field(default_factory=lambda: [0.0] * 6)

    def __post_init__(self):
        room = max(len("".join(self.toxic).encode()), len("".join(self.ordinary).encode()))
        self._toxic = compressor(self.common, self.toxic, room)
        self._ordinary = compressor(self.common, self.ordinary, room)

    def savings(self, text: str | None) -> list[float]:
        """Largest, mean of the three largest, mean, mean beyond two bytes, and share from three bytes."""
        toxic, ordinary = self._toxic.compress, self._ordinary.compress
        v = np.sort([len(ordinary(w)) - len(toxic(w)) for w in windows(text or "", self.window)] or [0])[::-1]
        return [float(x) for x in (v[0], v[:3].mean(), v.mean(), np.maximum(v - 2, 0).mean(), (v >= 3).mean())]

    def score(self, text: str | None) -> float:
        x = (np.array(self.savings(text)) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-(x @ self.weights[:5] + self.weights[5]))))

    def settings(self) -> dict:
        return {k: v for k, v in vars(self).items() if not k.startswith("_")}


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 3000, rate: float = 0.5) -> np.ndarray:
    """Weights and, last, the intercept of a weighted logistic regression on scaled features."""
    z = np.c_[x, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        w -= rate * (z.T @ (weight * (1 / (1 + np.exp(-z @ w)) - y)) / max(weight.sum(), 1e-9) + 1e-3 * w)
    return w


def cross_validated_loss(x: np.ndarray, y: np.ndarray, weight: np.ndarray, folds: int = 4) -> float:
    """Mean logarithmic loss of rows that the regression was not fitted on."""
    fold, total = np.arange(len(y)) % folds, 0.0
    for k in range(folds):
        w = fit_logistic(x[fold != k], y[fold != k], weight[fold != k], steps=500)
        odds = np.c_[x[fold == k], np.ones((fold == k).sum())] @ w
        total += (weight[fold == k] * (np.logaddexp(0, odds) - y[fold == k] * odds)).sum()
    return total / weight.sum()


def typical_strings(sample: DataFrame, label: str, text: str = "text") -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
    """Word beginnings typical of documents with label 1, and of those with label 0, the best evidence first.

    Each comes with the share of its documents that have it.  A string counts once per document.
    """
    sizes = {r[label]: r["count"] for r in sample.groupBy(label).count().collect()}
    ones, zeros = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    words = F.array_distinct(F.split(F.trim(F.lower(text)), r"\s+"))
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    low, high = START_CHARS
    starts = F.flatten(F.transform(padded, lambda w: F.transform(F.sequence(F.lit(low), F.greatest(F.lit(low), F.least(F.length(w), F.lit(high)))), lambda n: F.left(w, n))))
    counts = sample.select(label, F.explode(F.array_distinct(starts)).alias("s")).groupBy("s").agg(F.sum(label).alias("a"), F.sum(1 - F.col(label)).alias("b"))
    found = []
    for a, b, na, nb in (("a", "b", ones, zeros), ("b", "a", zeros, ones)):
        share, other = F.col(a) / na, (F.col(b) + 0.5) / (nb + 1)
        both = (F.col(a) + F.col(b)) / (na + nb)
        evidence = 2 * (F.col(a) * F.log(share / both) + F.when(F.col(b) > 0, F.col(b) * F.log(F.col(b) / nb / both)).otherwise(0))
        rows = counts.filter((share >= min(LEAST_SHARES)) & (F.col(a) >= 3) & (share >= LEAST_RATIO * other)).select("s", share.alias("share"), F.round(evidence, 6).alias("e"))
        best = rows.filter(F.col("e") >= LEAST_EVIDENCE).orderBy(F.desc("e"), F.desc(F.length("s")), "s").limit(TYPICAL_BYTES).collect()
        found.append([(r["s"], r["share"]) for r in best])
    return found[0], found[1]


def without_overlaps(strings: list[tuple[str, float]], least_share: float) -> list[str]:
    """The strings that enough documents have; of overlapping ones the first stays."""
    chosen: list[str] = []
    for s, share in strings:
        if share >= least_share and len("".join(chosen)) + len(s) <= TYPICAL_BYTES and not any(s.startswith(c) or c.startswith(s) for c in chosen):
            chosen.append(s)
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", docs_per_class: int = 1500) -> ToxicityModel:
    """Make dictionaries from two thirds of a bounded labelled sample; choose among their settings and calibrate on the rest."""
    sample = stored(labelled_documents(docs, labels, label, docs_per_class), "toxicity-sample")
    last = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(3)) == 0
    basis = sample.filter(~last)
    typical = typical_strings(basis, label)
    words = basis.select(F.explode(F.array_distinct(F.split(F.trim(F.lower("text")), r"\s+"))).alias("w")).groupBy("w").count()
    frequent = [r["w"] for r in words.orderBy(F.desc("count"), "w").limit(max(COMMON_WORDS)).collect()]
    models = []
    for window, common, least in product(WINDOW_BYTES, COMMON_WORDS, LEAST_SHARES):
        toxic, ordinary = (without_overlaps(strings, least) for strings in typical)
        models.append(ToxicityModel([w for w in frequent[:common] if not any(f" {w} ".startswith(s) for s in toxic + ordinary)], toxic, ordinary, window))
    measured = _measure(sample.filter(last), models, "savings array<array<double>>", lambda known, t: [m.savings(t) for m in known], [label])
    rows = measured.orderBy(F.xxhash64("savings"), label).collect()
    y = np.array([r[label] for r in rows], float)
    prior = min(0.99, max(0.01, class_share(labels, label)))
    if len(set(y)) < 2:
        models[0].weights[5] = float(np.log(prior / (1 - prior)))
        return models[0]
    weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    x = np.array([r["savings"] for r in rows])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = (x - mean) / scale
    best = int(np.argmin([cross_validated_loss(x[:, i], y, weight) for i in range(len(models))]))
    chosen = models[best].settings() | {"mean": mean[best].tolist(), "scale": scale[best].tolist(), "weights": fit_logistic(x[:, best], y, weight).tolist()}
    return ToxicityModel(**chosen)


def _measure(docs: DataFrame, models: list[ToxicityModel], column: str, output, keep: list[str] | None, text: str = "text") -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([m.settings() for m in models])

    def start():
        known = [ToxicityModel(**settings) for settings in shared.value]
        return lambda texts: ([output(known, t) for t in texts],)

    return add_columns(docs, text, column, start, keep)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    Null and empty texts save nothing and get the score of a text without typical strings.
    """
    return _measure(docs, [model], "score double", lambda known, t: known[0].score(t), keep, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
