"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the embeddings of its character sequences (three and four bytes long, word
edges included), each found by hashing into a fixed table.  A linear layer and a softmax turn the
mean into language probabilities.  Embeddings and layer are trained together by stochastic
gradient descent.  Because both are linear, they fold into one table of scores per hash bucket
for prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.llm.sampling import labelled_sample
from estatemill.sources.tables import stored, table_path

BUCKET_BITS = 14
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"
CLEARLY = 5  # more wrong than right predictions that a rejection needs
SNIPPET_WORDS = 3
LEVELS = 100  # of probability, at which wrong and right predictions are counted

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
_SPACES = bytes(32 if b < 128 and chr(b).isspace() else b for b in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def subword_buckets(text: str) -> list[np.ndarray]:
    """Hash buckets of a text's subwords, in arrays of bounded size."""
    data = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_SPACES, _NOT_LETTERS) + b"  "
    out, shift = [], np.uint32(32 - BUCKET_BITS)
    for at in range(0, len(data) - 3, BYTES_AT_ONCE):
        x = np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE + 3, len(data) - at), at).astype(np.uint32)
        three = x[:-3] << 16 | x[1:-2] << 8 | x[2:-1]
        four = three << 8 | x[3:]
        out += [three * np.uint32(2654435761) >> shift, four * np.uint32(2246822519) >> shift]
    return out


def subword_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a whole text's subwords fall into, and the share of its subwords in each."""
    counts = np.zeros(1 << BUCKET_BITS)
    for buckets in subword_buckets(text):
        counts += np.bincount(buckets, minlength=len(counts))
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    reject_below: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text):
            total += self.scores.take(buckets, axis=0).sum(axis=0)
            n += len(buckets)
        return _softmax((total / max(n, 1) + self.bias)[None, :])[0]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], dim: int = 16, epochs: int = 12, rate: float = 0.5, batch: int = 32, seed: int = 7) -> LanguageModel:
    """Fit on the subword shares of labelled texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    y = np.searchsorted(names, languages)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim))
    layer, bias = rng.normal(0, 0.1, (dim, len(names))), np.zeros(len(names))
    weight = len(texts) / len(names) / np.maximum(np.bincount(y, minlength=len(names)), 1)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            sizes = np.array([len(texts[i][0]) for i in chosen])
            buckets, shares = (np.concatenate([texts[i][part] for i in chosen]) for part in (0, 1))
            mean = np.add.reduceat(table[buckets] * shares[:, None], np.r_[0, sizes.cumsum()[:-1]])
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            error *= weight[y[chosen], None]
            pull = error @ layer.T
            layer -= step * mean.T @ error
            bias -= step * error.mean(axis=0)
            np.add.at(table, buckets, -step * 8 * np.repeat(pull, sizes, axis=0) * shares[:, None])
    return LanguageModel(names, (table @ layer).astype(np.float32), bias)


def snippet_predictions(model: LanguageModel, text: str) -> list[int]:
    """How many of a text's snippets are taken for each language, at each level of probability."""
    counts, words = np.zeros((len(model.languages), LEVELS), int), text.split()
    for at in range(0, len(words), SNIPPET_WORDS):
        name, p = model.predict(" ".join(words[at : at + SNIPPET_WORDS]))
        if p > 0:
            counts[model.languages.index(name), min(int(p * LEVELS), LEVELS - 1)] += 1
    return counts.ravel().tolist()


def rejection_level(model: LanguageModel, held: DataFrame, text: str, lang: str) -> float:
    """Probability below which predictions for snippets of ``held`` were wrong clearly more often than right."""
    known = held.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        judge = LanguageModel(**known.value)
        return lambda texts: ([snippet_predictions(judge, t) for t in texts],)

    counted = add_columns(held, text, "_counts array<long>", start, [lang]).select(lang, F.posexplode("_counts").alias("at", "n"))
    balance = np.zeros(LEVELS)
    for truth, at, n in counted.groupBy(lang, "at").agg(F.sum("n")).collect():
        balance[at % LEVELS] += -n if model.languages[at // LEVELS] == truth else n
    balance = balance.cumsum()
    return float(balance.argmax() + 1) / LEVELS if balance.max() >= CLEARLY else 0.0


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", docs_per_language: int = 300) -> LanguageModel:
    """Train on the whole texts of a bounded sample of the rows with a language.

    A fifth of the sample only calibrates the rejection.  It is tried in snippets of three words, where
    mistakes do happen.
    """
    chosen = labelled_sample(docs.filter(F.col(text).rlike(r"\p{L}")), lang, docs_per_language, doc_id).select(doc_id, text, lang)
    chosen = stored(chosen, "language-sample")
    held = F.pmod(F.xxhash64(doc_id, F.lit("calibrate")), F.lit(5)) == 0

    def start():
        def work(texts):
            shares = [subword_shares(t) for t in texts]
            return [b.tobytes() for b, _ in shares], [s.tobytes() for _, s in shares]

        return work

    # Texts of any length come down to one number per bucket.
    rows = add_columns(chosen.filter(~held), text, "_buckets binary, _shares binary", start, [lang]).orderBy(F.xxhash64("_buckets", "_shares"), lang).collect()
    model = train([(np.frombuffer(r["_buckets"], np.int32), np.frombuffer(r["_shares"], np.float32)) for r in rows], [r[lang] for r in rows])
    if model.languages:
        model.reject_below = rejection_level(model, chosen.filter(held), text, lang)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``rejected``.

    Texts that are null or have no letter are ``und`` with score 0 and rejected.  If the model knows
    no language, every text is ``und`` with score 0, but only those without a letter are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        known = LanguageModel(**shared.value)

        def work(texts):
            found = [known.predict(t) for t in texts]
            rejected = [f[0] == UNKNOWN or f[1] < known.reject_below for f in found] if known.languages else [not has_letter(t) for t in texts]
            return [f[0] for f in found], [f[1] for f in found], rejected

        return work

    return add_columns(docs, text, "lang_pred string, score double, rejected boolean", start, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
