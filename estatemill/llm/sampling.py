"""Bounded samples of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each label value, or all of them if it has fewer.

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones, and without sorting
    or gathering a class.  Rows with a null label are left out.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / n)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``label`` of a bounded sample of documents, about ``per_class`` for each label.

    Of several labels for one id the largest counts.  The sample of labels is bounded, so it goes
    to every task and the documents stay where they are.
    """
    known = labels.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    chosen = labelled_sample(known, label, per_class, key)
    return docs.select(key, F.coalesce(text, F.lit("")).alias(text)).join(F.broadcast(chosen), key)


def document_sample(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` of about ``size`` documents, chosen by a hash of ``key``; of all if there are fewer."""
    share = size / max(docs.count(), 1)
    return docs.filter(F.pmod(F.xxhash64(key, F.lit("any")), F.lit(1 << 30)) < share * (1 << 30)).select(key, F.coalesce(text, F.lit("")).alias(text))


def class_share(labels: DataFrame, label: str) -> float:
    """Share of label 1 among the rows that have a label; one half if there are none."""
    share = labels.agg(F.avg(label)).first()[0]
    return 0.5 if share is None else float(share)
