"""Packing tokenized documents into fixed-length training sequences with minimum bin slack.

Documents longer than a sequence are cut into full sequences and a rest.  How the rests share
sequences depends only on how many there are of each length, a table of at most ``capacity``
rows however large the corpus.  A plan is made from that table: the longest length left opens a
sequence, a subset-sum over bitsets finds the multiset of other lengths that fills it closest to
capacity, and the same multiset is repeated as often as the counts allow.  Each rest then takes
its place by its number among the rests of its length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from estatemill.operators.pages import ship_by_value
from estatemill.sources.tables import stored, table_path

CAPACITY = 1024
END_ID = 0
DOCS_AT_ONCE = 256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# 10,000 and more characters of Unicode white space.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_encoding(ranks_file: str):
    """Byte-level BPE from a rank file (base64 token and rank per line); the id after the last rank ends a text."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_ids(encoding, text: str) -> np.ndarray:
    """Ids of a text, however long its runs of white space.

    The pattern takes such a run, but for a last character before a word, as one piece.  It would run out
    of stack on millions of characters, so long runs are cut out and encoded directly.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below.

    Bit s of ``reached`` says that some choice sums to s.  Counts are taken in doubling lots, so
    a length costs a logarithmic number of shifts; going back over the lots recovers the choice.
    """
    mask, reached, lots = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(lot, left)
            lots.append((length, take, reached))
            reached |= reached << length * take & mask
            left, lot = left - take, lot * 2
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(lots):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Where the n-th piece of each length goes: (length, first, last, copies, sequence, offset).

    Pieces ``first`` to ``last`` (exclusive) of ``length`` go to sequences from ``sequence`` on,
    ``copies`` to each, side by side from ``offset``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = best_fill(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            plan.append((length, used[length], used[length] + n * repeats, n, sequence, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def cut_into_pieces(docs: DataFrame, ranks_file: str, keep: list[str], text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut the ids into pieces of at most ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``part`` and ``number`` say which task
    made the piece and how many of the same length it had made before; they hold once the
    result is stored.
    """
    added = StructType.fromDDL("start long, length int, ids binary, doc_tokens long, part int, number long")
    keep = [c for c in keep if c not in added.names]
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, made = load_encoding(ranks_file), TaskContext.get().partitionId(), {}
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch, rows, source = whole.slice(at, DOCS_AT_ONCE), [], []
                for i, value in enumerate(batch.column(len(keep)).to_pylist()):
                    ids = np.append(token_ids(encoding, value or ""), end_id).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        number = made.get(len(piece), 0)
                        made[len(piece)] = number + 1
                        rows.append((start, len(piece), piece.tobytes(), len(ids), part, number))
                        source.append(i)
                carried = batch.select(range(len(keep))).take(pa.array(source)).columns if keep else []
                yield pa.RecordBatch.from_arrays([*carried, *map(pa.array, zip(*rows, strict=True), types)], names=keep + added.names)

    ship_by_value()
    schema = StructType([*[docs.schema[c] for c in keep], *added.fields])
    return docs.select(*[docs[c] for c in keep], docs[text].alias("_text")).mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Stored pieces with their ``sequence_id`` and ``offset`` instead of ``part`` and ``number``."""
    made = pieces.groupBy("length", "part").count()
    by_length = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "part", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # The plan's size depends on the capacity alone, so it can go to every task.
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "length int, _first long, _last long, _copies long, _sequence long, _offset long"
    )
    numbered = pieces.join(before, ["length", "part"]).withColumn("_n", F.col("number") + F.col("_before"))
    placed = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"]) & (F.col("_n") >= F.col("_first")) & (F.col("_n") < F.col("_last")))
    within = F.col("_n") - F.col("_first")
    return placed.select(
        *[pieces[c] for c in pieces.columns if c not in ("part", "number", "sequence_id", "offset")],
        F.expr("_sequence + (_n - _first) div _copies").alias("sequence_id"),
        (F.col("_offset") + within % F.col("_copies") * pieces["length"]).alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks_file: str, keep: list[str], text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document with their ids, sequence and offset; ``keep`` columns go along.

    A null text is empty and still has its end id.  Repeated rows are packed each on its own.
    Input columns named like an added one are replaced.
    """
    return place_pieces(stored(cut_into_pieces(docs, ranks_file, keep, text, capacity), "pieces"), capacity)


def vocabulary(folder: str | None = None) -> str:
    """Rank file of the 50k byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = cut_into_pieces(docs, vocabulary(), ["doc_id"])
    light = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(stored(light, "pieces")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
