"""From crawled documents to packed training sequences.

Documents pass through five stages.  Each takes all that the one before kept; between stages the
documents are written out and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.decontaminate import find_contamination
from estatemill.llm.language import fit_languages, identify_languages
from estatemill.llm.packing import pack_documents, vocabulary
from estatemill.llm.pii import redact
from estatemill.llm.simhash import near_duplicates
from estatemill.sources.tables import stored, table_path


def _kept(docs: DataFrame, judge, keep) -> DataFrame:
    """Rows of ``docs`` that pass ``keep`` after ``judge`` added its columns.

    ``judge`` sees the columns under other names, so none of its own can replace one of them.
    """
    names = {c: f"_doc_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.toDF(*names.values()), names["text"])
    return judged.filter(keep).select(*[judged[new].alias(old) for old, new in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without any letter included.

    If no document states its language, there is nothing to learn from, and only those without any
    letter are dropped.
    """
    model = fit_languages(docs)
    return _kept(docs, lambda rows, text: identify_languages(rows, model, text), ~F.col("rejected"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so repeated ids with different texts are different
    documents and fully repeated rows are one.
    """
    key = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    rows = docs.withColumn("_key", key)
    found = near_duplicates(rows, shingle_words=4, max_bits=4, doc_id="_key")
    first = found.filter(F.col("_key") == F.col("component_id")).select("_key")
    return rows.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _kept(docs, lambda rows, text: find_contamination(rows, benchmark, text), F.col("n_hit") == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the stated text length up to date."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return pack_documents(docs, vocabulary(), ["doc_id"])


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of all documents that every stage kept."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
