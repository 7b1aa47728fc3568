"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern.  A window of the shortest
pattern's length moves over a document's words.  The pair of words at its end says how far it
may move before a pattern can end there: a pair that no pattern holds lets it jump by nearly a
whole window, so most words are never looked at.  Where the shift is zero, the pair selects the
patterns that end in it, those with the right first words are picked from them, and comparing
the words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.sources.tables import table_path

WINDOW_WORDS = 10
ITEMS_AT_ONCE = 5_000

# Digits, letters (A-Z lower-cased) and every byte of a non-ASCII character belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WordSearch:
    """Search for patterns of one length (in words)."""

    def __init__(self, patterns: dict[tuple, list], length: int):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict = {}
        self.ending: dict = defaultdict(lambda: defaultdict(list))
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.ending[words[-self.block :]][words[: self.block]].append((words, items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, list]]:
        """End (exclusive) and items of every occurrence, in order."""
        length, block, furthest, shift = self.length, self.block, self.furthest, self.shift
        at, n = length, len(words)
        while at <= n:
            end = tuple(words[at - block : at])
            step = shift.get(end, furthest)
            if step:
                at += step
                continue
            window = tuple(words[at - length : at])
            for pattern, items in self.ending[end].get(window[:block], ()):
                if pattern == window:
                    yield at, items
            at += 1


def searches_of(items: Iterable[tuple[object, str | None]], window_words: int = WINDOW_WORDS) -> list[WordSearch]:
    """One search per pattern length: the window's, and those of items too short for a window."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[at : at + length])].add(item)
    return [WordSearch({w: sorted(i) for w, i in found.items()}, length) for length, found in patterns.items()]


def scan(text: str | None, searches: list[WordSearch]) -> tuple[int, list[tuple[int, int]], list]:
    """Number of words, stretches of words inside occurrences (end exclusive), and items found."""
    words = words_of(text)
    spans, items = [], set()
    for search in searches:
        for end, found in search.occurrences(words):
            start = end - search.length
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
            items.update(found)
    return len(words), spans, list(items)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence), ``hit_spans`` and ``items``.

    ``hit_spans`` are word offsets in order; they may overlap.  ``items`` are the ids of the items
    with an occurrence, as strings in binary order.  Null and empty texts have no words and no
    hits, on either side; repeated items and documents count like any other row; an item with a
    null id is ignored.  The benchmark goes to the tasks in blocks of about ``ITEMS_AT_ONCE``
    items.  Each block is one more pass over the documents as they stream by, so a large
    benchmark takes more time, not more memory.
    """
    items = benchmark.filter(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "hit_spans", "items")]
    found, made = docs, []
    for block in range(blocks):
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()]
        carry = list(dict.fromkeys(kept + made + [text] * (block < blocks - 1)))
        made.append(f"_block_{block}")
        found = _scan_block(found, rows, text, carry, made[-1])
    spans = F.array_sort(F.concat(*[found[c]["spans"] for c in made]))
    hit = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["to"], x["to"]).alias("to"),
            (s["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(s["to"], x["from"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    names = F.array_sort(F.array_distinct(F.concat(*[found[c]["items"] for c in made])))
    return found.select(*[found[c] for c in kept], found[made[0]]["n_words"].alias("n_words"), hit.alias("n_hit"), spans.alias("hit_spans"), names.alias("items"))


def _scan_block(docs: DataFrame, items: list[tuple], text: str, keep: list[str], name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def start():
        searches = searches_of(shared.value)
        return lambda texts: ([scan(t, searches) for t in texts],)

    return add_columns(docs, text, f"{name} struct<n_words: long, spans: array<struct<from: int, to: int>>, items: array<string>>", start, keep)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
