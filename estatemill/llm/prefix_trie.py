"""Prefix trie of conversations, built by cutting turn sequences in halves instead of turn by turn.

A conversation's beginnings are the nodes; conversations that begin alike share them.  Sequences are
cut at half of their depth and the halves again, down to single turns.  Names of stretches are put
together from those of their halves; then every cut prefix is named from the one before it and the
stretch between them.  All conversations and stretches of one size are handled at once, so the number
of steps grows with the logarithm of the longest conversation, and equal beginnings get equal names
without ever being compared.  Totals are summed up each conversation's own branch, then grafted
onto the nodes that it shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemill.llm.groups import join_groups
from estatemill.operators.pages import ship_by_value
from estatemill.operators.sequence import keyed_sequence
from estatemill.sources.tables import stored

STRETCH = 10  # totals are summed within 2^10 turns first, so that no task needs a whole conversation


def _name(*parts: str | Column) -> Column:
    """128-bit name of a sequence of binary names."""
    return F.unhex(F.md5(F.concat(*parts)))


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 0), ``name``, ``bytes`` of the text, and whether it is the ``last`` turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.select(
        "conv_id", "turn", role.alias("role"), _name(F.unhex(F.md5(role)), F.unhex(F.md5(text))).alias("name"), F.octet_length(text).cast("long").alias("bytes")
    )
    chunk = F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(1 << 62)))
    numbered = keyed_sequence(named, ["conv_id"], ["turn", "role", "name"], chunk)
    return numbered.select("conv_id", (F.col("seq") - 1).alias("at"), "name", "bytes", (F.col("seq") == F.col("seq_total")).alias("last"))


def _named_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``name``, ``bytes`` and ``last`` of every prefix, the empty one included."""
    longest = (turns.agg(F.max("at")).first()[0] or 0) + 1 if not turns.isEmpty() else 0
    stretches = [turns]
    while 2 ** len(stretches) <= longest:
        halves = stretches[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
            *[F.max(F.when(F.col("at") % 2 == half, F.struct("name", "bytes", "last"))).alias(side) for half, side in enumerate(["left", "right"])]
        )
        whole = halves.filter("left IS NOT NULL AND right IS NOT NULL")
        stretches.append(stored(whole.select("conv_id", "at", _name("left.name", "right.name").alias("name"), "right.bytes", "right.last"), "stretches"))
    ends = turns.filter("last").select("conv_id").distinct()
    silent = conversations.join(ends.withColumn("last", F.lit(False)), "conv_id", "left")
    prefixes = silent.select("conv_id", F.lit(0).alias("depth"), _name(F.lit(b"")).alias("name"), F.lit(0).cast("long").alias("bytes"), F.coalesce("last", F.lit(True)).alias("last"))
    prefixes = stored(prefixes, "prefixes")
    for level in reversed(range(len(stretches) if longest else 0)):
        size = 1 << level
        next_ = stretches[level].filter("at % 2 = 0").select("conv_id", (F.col("at") * size).alias("depth"), F.struct("name", "bytes", "last").alias("next"))
        longer = prefixes.join(next_, ["conv_id", "depth"]).select(
            "conv_id", (F.col("depth") + size).alias("depth"), _name("name", "next.name").alias("name"), "next.bytes", "next.last"
        )
        prefixes = prefixes.unionByName(stored(longer, "prefixes"))
    return prefixes


def _totals(prefixes: DataFrame, nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``name`` of every node and the ``sums`` of its whole subtree.

    Each node belongs to one conversation, its smallest member.  What a conversation's nodes add up to
    from some depth on is grafted onto the node that it shares there.
    """
    own = nodes.select("conv_id", "depth", *sums)
    rows = prefixes.select("conv_id", "depth", "name").join(own, ["conv_id", "depth"], "left").withColumn("stretch", F.shiftright("depth", STRETCH))
    below = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth"))
    rows = rows.select("conv_id", "stretch", "name", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in sums])

    deeper = own.filter(F.col("depth") >= 1 << STRETCH).groupBy("conv_id", F.shiftright("depth", STRETCH).alias("stretch")).agg(*[F.sum(c).alias(c) for c in sums])
    # A stretch without nodes of its own lies above all that have some.
    first = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    upward = deeper.select("conv_id", "stretch", F.coalesce(F.lead("stretch").over(first), F.lit(-1)).alias("above"), *[F.sum(c).over(first).alias(f"deeper_{c}") for c in sums])
    upward = upward.select("conv_id", F.explode(F.sequence(F.col("above"), F.col("stretch") - 1)).alias("stretch"), *[f"deeper_{c}" for c in sums]).filter("stretch >= 0")
    rows = rows.join(upward, ["conv_id", "stretch"], "left")
    return rows.groupBy("name").agg(*[F.sum(F.col(c) + F.coalesce(f"deeper_{c}", F.lit(0))).alias(c) for c in sums])


def _ends_digest(ends: DataFrame) -> DataFrame:
    """Per ``name``, the SHA-256 of its conversation ids, ascending and comma-joined.

    Ids are sorted and written out as text by ranges, so a large group spreads over many tasks.  A digest
    can only be taken in order: one task reads a group's text, but as it streams by.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            names, ids = batch.column(0), batch.column(1).cast(pa.string()).to_pylist()
            changes = pc.indices_nonzero(pc.not_equal(names[1:], names[:-1])).to_pylist()
            starts = [0, *(i + 1 for i in changes)]
            texts = [",".join(ids[i:j]) for i, j in zip(starts, [*starts[1:], len(ids)])]
            at = pa.array(starts)
            yield pa.RecordBatch.from_arrays([names.take(at), batch.column(1).take(at).cast(pa.int64()), pa.array(texts)], names=["name", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, name, total = [], None, None
        for batch in batches:
            for new, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if new == name:
                    total.update(b"," + text.encode())
                    continue
                if name is not None:
                    made.append((name, total.hexdigest()))
                name, total = new, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.binary()), pa.array([m[1] for m in made], pa.string())], names=["name", "ends_sha256"])
            made = []
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([total.hexdigest()])], names=["name", "ends_sha256"])

    ship_by_value()
    in_order = ends.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    texts = in_order.mapInArrow(join_ids, "name binary, first long, ids string")
    return texts.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, NULL first; equal ones by role, then by a digest of the text.  A NULL
    role or text counts as empty, and repeated rows are repeated turns.  ``conversations`` names all
    ``conv_id`` if some may have no turn.  Other columns are ignored.  No conversation gives no row, and
    rows with a NULL ``conv_id`` belong to none.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the parent's ``conv_id``.  ``n_convs`` conversations begin so, ``n_children`` ways to
    go on follow, and ``n_leaves`` endings.  ``saved_tokens`` are the text bytes that caching each shared
    turn of the subtree once would save.  ``ends_sha256`` is a digest of the conversations that end here.
    """
    known = turns.filter("conv_id IS NOT NULL")
    conversations = (known if conversations is None else conversations.filter("conv_id IS NOT NULL")).select("conv_id").distinct()
    prefixes = _named_prefixes(stored(_numbered_turns(known), "numbered-turns"), conversations)

    nodes = prefixes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"), F.max("bytes").alias("bytes")
    )
    nodes = nodes.withColumns({"n_leaves": F.expr("int(n_convs = n_ends)").cast("long"), "saved_tokens": F.expr("(n_convs - 1) * bytes")})
    nodes = stored(nodes, "trie-nodes")
    totals = _totals(prefixes, nodes, ["n_leaves", "saved_tokens"])
    ends = _ends_digest(prefixes.filter("last"))

    parent = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    linked = stored(nodes.filter("depth > 0").select("name", "conv_id", "depth").join(parent, ["conv_id", "depth"]).select("name", "parent"), "trie-links")
    children = linked.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    parents = stored(children.join(nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"), "trie-parents")
    named_parents = join_groups(linked, parents, "parent", "n_children").select("name", "parent_conv_id")
    children = parents.select(F.col("parent").alias("name"), "n_children")

    whole = nodes.drop("n_leaves", "saved_tokens").join(totals, "name")
    for more in (named_parents, children, ends):
        whole = whole.join(more, "name", "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
