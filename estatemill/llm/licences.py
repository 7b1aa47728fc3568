"""Licence scan by canonical digests.

Two copies of a licence rarely agree in every character.  A text is therefore brought to a canonical
form first: lower case, words only, one spelling of words that are written in several ways, and
without the title and copyright statements above it or the instructions for use below it.  Line
breaks leave no trace in it.  The digest of the whole canonical text is then joined to the digests of
known licences.  Every line and paragraph of a document is looked up in the same way, so that a
licence notice inside a longer document is found too.

The known texts are in the folder ``licence_texts``: full texts named by their SPDX identifier, and
tables of customary notices and of identifiers.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.sources.tables import table_path


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known licence text, then of every notice."""
    stored = sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in stored if f.name.endswith(".txt")]
    notices = [line.split("\t") for f in stored if f.name.endswith(".tsv") for line in f.read_text("utf-8").splitlines()]
    return full + [(licence, text) for licence, text in notices]


KNOWN_TEXTS = known_texts()


def up_to(start: str, end: str) -> str:
    """Pattern of ``start``, a name of any length and ``end``; the name doesn't hold ``start`` again."""
    return rf"\b{start} (?:(?!\b{start}\b).)+? {end}\b"


# Spellings that mean the same, each brought to the second form; they apply to words with one space between.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\bsub licen", "sublicen"),
    (r"\bnon infringement", "noninfringement"),
    (r"\bmerchantibility", "merchantability"),
    (r"\borganisation", "organization"),
    (r"\bcreative commons\b", "cc"),
    (r"\bhttps\b", "http"),
    (r"\bv(?:er(?:sion)?)? ?(?=[0-9])", "version "),
    # Who gives the licence, and the numbers of a list that some copies mark by stars.
    (up_to("neither the names? of", "nor the names of (?:its |their )?contributors"), "neither the name of the holder nor its contributors"),
    (up_to("provided by", "as is"), "provided by the holder as is"),
    (up_to("in no event shall", "be liable"), "in no event shall the holder be liable"),
    (r"\b[1-3] (?=redistributions (?:of|in) |neither the name )", ""),
]
TITLE = (
    r"(?:the )?(?:mit|expat|isc|zlib|unlicense|boost software|apache|gnu|(?:new |modified |revised |simplified )?bsd|[0-3] clause bsd)\b"
    r"(?: [\p{L}\p{N}]+){0,4}? license\b"
)
STATEMENT = r"(?:copyright\b|(?:c )?(?:19|20)[0-9]{2}\b|all rights reserved\b)"
OPENING = (
    r"permission (?:is hereby granted|to use|is granted)|redistribution and use|everyone is permitted|terms and conditions for use|"
    r"this software is provided|this is free and unencumbered|(?:licensed|released|distributed) under|"
    r"this (?:\p{L}+ is licensed|\p{L}+ is free software|source code form)"
)
# All statements above the licence go, however many there are; a project's name of up to 80 characters may come first.
ABOVE = rf"^(?:{TITLE}|{STATEMENT}|.{{1,80}}? copyright (?:c )?(?:19|20)[0-9]{{2}}\b).*?(?=\b(?:{OPENING})\b)"
BELOW = r" (?:end of terms and conditions(?:(?: appendix)? how to apply .*)?|copyright (?:c )?(?:19|20)[0-9]{2}\b.{0,100})$"

MARKER = r"(?i)licen[cs]|permission|copyright"  # each known text has one of these words
IDENTIFIER = "SPDX-License-Identifier: "
BLANK_LINE = r"\n(?=[^\p{L}\p{N}\n]*(?:\n|\z))"
SEVERAL_LINES = r"[\p{L}\p{N}][^\n]*\n[^\n]*[\p{L}\p{N}]"


def canonical(text: Column) -> Column:
    """Canonical form of a text; empty if nothing but punctuation is there."""
    out = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), "©", " copyright "), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS:
        out = F.regexp_replace(out, spelling, usual)
    return F.regexp_replace(F.regexp_replace(out, ABOVE, ""), BELOW, "")


def identifiers(line: Column) -> Column:
    """One notice for each licence of the SPDX expression in a line; exceptions to a licence are left out."""
    stated = F.regexp_extract(line, rf"(?i){IDENTIFIER.strip()}\s*(.*)", 1)
    stated = F.regexp_replace(F.regexp_replace(stated, r"(?i)\s+with\s+[\w.-]+", ""), r"(?<=[0-9])\+", "-or-later")
    return F.transform(F.split(stated, r"(?i)\s+(?:and|or)\s+|[()]"), lambda name: F.concat(F.lit(IDENTIFIER), name))


def _paragraphs(text: Column) -> Column:
    """Number of the first line, and digest, of each paragraph of several lines."""

    def numbered(parts: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            first = F.aggregate(F.slice(parts, 1, i), F.lit(1), lambda n, p: n + F.size(F.split(p, "\n"))) + (i > 0).cast("int")
            return F.when(part.rlike(MARKER) & part.rlike(SEVERAL_LINES), F.struct(first.alias("line"), F.md5(canonical(part)).alias("digest")))

        return F.transform(parts, one)

    # As the only element of an array, the text is split once and not again for every paragraph.
    return F.flatten(F.transform(F.array(F.split(text, BLANK_LINE)), numbered))


def licence_digests(known: DataFrame) -> DataFrame:
    """``licence`` and ``digest`` of a table of ``licence`` and ``text``, each digest once."""
    digests = known.select("licence", canonical(F.col("text")).alias("c")).filter("c != ''")
    return digests.groupBy(F.md5("c").alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``licence`` and ``line`` of every licence text in a document.

    ``line`` is 0 if the whole document is the licence, else the number of the line, or of the first
    line of the paragraph.  Documents without a known licence, null and empty texts included, have no
    rows; repeated documents and lines each have their own.  Only texts with a word that all licences
    share are normalised.
    """
    rows = docs.filter(F.col(text).rlike(MARKER)).select(doc_id, F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
    nothing = F.array().cast("array<struct<line: int, digest: string>>")

    def unit(line: Column, of: Column) -> Column:
        return F.struct(line.cast("int").alias("line"), F.md5(canonical(of)).alias("digest"))

    def in_line(s: Column, i: Column) -> Column:
        tagged = F.transform(identifiers(s), lambda name: unit(i + 1, name))
        return F.when(s.rlike(f"(?i){IDENTIFIER.strip()}"), tagged).when(s.rlike(MARKER), F.array(unit(i + 1, s))).otherwise(nothing)

    units = F.flatten(F.transform(F.split("_text", "\n"), in_line))
    longer = F.concat(F.array(unit(F.lit(0), F.col("_text"))), units, _paragraphs(F.col("_text")))
    units = F.when(F.col("_text").contains("\n"), longer).otherwise(units)
    found = rows.select(doc_id, "_row", F.explode(units).alias("_unit")).filter("_unit is not null").select(doc_id, "_row", "_unit.*")
    found = found.join(licence_digests(known), "digest").dropDuplicates(["_row", "line", "licence"])
    return found.select(doc_id, "licence", F.col("line").cast("long").alias("line"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in the documents."""
    known = spark.createDataFrame(KNOWN_TEXTS, "licence string, text string")
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")), known)
