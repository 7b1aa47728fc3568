"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A document's fingerprint is the bitwise majority of the hashes of its word shingles.  To find
fingerprints that differ in a few bits without comparing all of them, each 64-bit fingerprint is
cut into three segments, and every segment is decoded with the perfect binary Golay code, in
which each 23-bit word lies within three bits of exactly one codeword.  A segment's keys are the
codewords that it, or any word one bit away from it, decodes to: six at most.  Two segments that
differ in at most two bits always share a key.  If two fingerprints differ in five bits or fewer,
at most one segment differs in three or more, so the other two both share a key.  A join on pairs of
segment keys therefore finds every such pair, and comparing the fingerprints confirms it.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.operators.components import connected_components
from estatemill.sources.tables import stored, table_path

SHINGLES_AT_ONCE = 1 << 16
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_COLUMNS = np.arange(8) * 256

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides x^23 - 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each
SEGMENT_PAIRS = tuple(combinations(range(3), 2))
MOST_BITS = 5


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text; 0 if it has no words.

    A-Z are lower-cased and ASCII white space separates words.  A text of fewer words than a
    shingle is one shingle.  Repeated shingles count each time; a tied bit is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        shingles = [b" ".join(words[i : i + shingle_words]) for i in range(at, min(n, at + SHINGLES_AT_ONCE))]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_COLUMNS).ravel(), minlength=2048).reshape(8, 256)
    ones = np.einsum("bv,vk->bk", counts, BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the signed 64-bit ``fingerprint`` of each text."""

    def start():
        return lambda texts: (np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64),)

    return add_columns(docs, text, "fingerprint long", start, keep)


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def codeword_offsets() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, what to XOR to a word to get the codewords of its keys, nearest first.

    The second array tells which of the six places hold a further codeword.
    """
    error = np.zeros(2048, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            error[_syndrome(word)] = word
    offsets, used = np.zeros((2048, 6), np.int64), np.zeros((2048, 6), bool)
    flips = [(1 << b, _syndrome(1 << b)) for b in range(23)]
    for s in range(2048):
        near = list(dict.fromkeys([int(error[s]), *(flip ^ int(error[s ^ t]) for flip, t in flips)]))
        offsets[s, : len(near)], used[s, : len(near)] = near, True
    return offsets, used


def segment_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Golay message (12 bits) of each key's codeword, six places per segment value."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return (values[:, None] ^ offsets[rest]) >> 11, rest


def _explode_keys(fingerprints: DataFrame) -> DataFrame:
    """Every (key, fingerprint); ``nearest`` has a bit per segment of the pair whose key is its nearest codeword."""
    import pyarrow as pa

    def run(batches):
        offsets, used = codeword_offsets()
        for batch in batches:
            whole = batch.column(0).to_numpy()
            for at in range(0, len(whole), 4096):
                f = whole[at : at + 4096]
                parts = [segment_keys((f.view(np.uint64) >> np.uint64(s)).astype(np.int64) & ((1 << w) - 1), offsets) for s, w in SEGMENTS]
                for pair, (i, j) in enumerate(SEGMENT_PAIRS):
                    (x, sx), (y, sy) = parts[i], parts[j]
                    real = used[sx][:, :, None] & used[sy][:, None, :]
                    row, p, q = np.nonzero(real)
                    key = (pair << 24) | (x[row, p] << 12) | y[row, q]
                    nearest = (p == 0).astype(np.int8) | ((q == 0).astype(np.int8) << 1)
                    yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(f[row]), pa.array(nearest)], names=["key", "fingerprint", "nearest"])

    return fingerprints.mapInArrow(run, "key int, fingerprint long, nearest byte")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``) at most ``max_bits`` apart."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: beyond it two segments may share no key")
    keys = _explode_keys(fingerprints.select("fingerprint").filter("fingerprint is not null").distinct())
    a, b = keys.alias("a"), keys.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    masks = [((1 << w) - 1) << s for s, w in SEGMENTS]
    masks = [F.lit(m - (1 << 64) if m >> 63 else m) for m in masks]
    far = [F.bit_count(differ.bitwiseAND(m)) for m in masks]
    # A close pair shares several keys.  Count it under the first pair of segments that are both
    # close and, where a segment is equal, under its nearest codeword only.
    both = F.col("a.nearest").bitwiseAND(F.col("b.nearest"))
    once = F.lit(False)
    for pair, (i, j) in enumerate(SEGMENT_PAIRS):
        first = [(far[x] > 2) | (far[y] > 2) for x, y in SEGMENT_PAIRS[:pair]]
        equal = ((far[i] > 0) | (both.bitwiseAND(F.lit(1)) > 0)) & ((far[j] > 0) | (both.bitwiseAND(F.lit(2)) > 0))
        here = (F.shiftright("a.key", 24) == pair) & equal
        for condition in first:
            here = here & condition
        once = once | here
    close = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= max_bits)
    # A fingerprint has up to 108 keys, which the planner can't know: it would take them for a small table and broadcast them.
    pairs = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & close & once)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a component is
    what links connect, named by its smallest id.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay repeated, with the same result; a null id keeps its
    row and never names a component unless all ids of the component are null.  Equal
    fingerprints are reduced to one before anything is compared, so groups of exact copies cost
    nothing more.
    """
    marked = stored(add_fingerprints(docs, shingle_words, text, keep=[doc_id]), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "distinct-fingerprints")
    linked = connected_components(stored(fingerprint_links(first, max_bits), "links"))
    # Files of ids and fingerprints are several times smaller than their rows in memory, so the planner would broadcast large tables.
    first, marked = first.hint("merge"), marked.hint("merge")
    named = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    renamed = stored(named.join(smallest, "component").select("fingerprint", "component_id"), "components")
    names = first.join(renamed, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return marked.join(names, "fingerprint").select(doc_id, "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
