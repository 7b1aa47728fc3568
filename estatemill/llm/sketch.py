"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches.

A text is a set of paragraph digests.  A sketch adds each digest to three of its cells, as a count,
an exclusive-or of the digests and one of their checksums.  Subtracting two sketches cancels what both
texts share.  A cell that holds a single digest gives it away; taking it out of its other cells
frees further ones, until all differing digests are known.  If some stay hidden, a larger sketch is
tried.  Long texts use one small sketch for every few digests, so the work grows with their length.

A text of few paragraphs also has digests of a few words each.  Two such texts are compared by
these, as a single change would leave them hardly any paragraph in common.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.sources.tables import stored, table_path

# A line, or about 160 characters of a longer one; it ends with a word, unless the text has no spaces.
PARAGRAPH = r"[^\n]{1,160}\S{0,40}"
FEW_WORDS = r"[^\n]{1,8}\S{0,24}"
FEW_PARAGRAPHS = 3
DIGESTS_PER_BLOCK = 5
SIZES = (24, 48, 96)  # cells of a block's sketch, tried in turn
PRINTED_CELLS = 12
CUTS = 256  # ids are cut into as many ranges of equal weight
CUTS_WITHIN = 64  # and each of these into as many of equal width


def digests(text: Column) -> Column:
    """Digests of a text's different paragraphs and, if those are few, negative ones of a few words each."""

    def pieces(pattern: str, digest) -> Column:
        return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda p: digest(F.xxhash64(p))))

    paragraphs = pieces(PARAGRAPH, lambda d: d.bitwiseAND((1 << 63) - 1))
    few_words = pieces(FEW_WORDS, lambda d: d.bitwiseOR(-(1 << 63)))

    # As the only element of an array, the paragraphs are worked out once.
    return F.element_at(F.transform(F.array(paragraphs), lambda found: F.when(F.size(found) > FEW_PARAGRAPHS, found).otherwise(F.concat(found, few_words))), 1)


def comparable(of: Column, other: Column) -> Column:
    """The digests of a text by which it is compared with another: of a few words if both have such, else of paragraphs."""
    short = F.exists(of, lambda d: d < 0) & F.exists(other, lambda d: d < 0)
    return F.when(short, F.filter(of, lambda d: d < 0)).when(F.exists(of, lambda d: d < 0), F.filter(of, lambda d: d >= 0)).otherwise(of)


def _cell(digest: Column, third: int, cells: int) -> Column:
    return F.pmod(F.shiftrightunsigned(digest, 8 + 18 * third), F.lit(cells // 3))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def sketch(signed: Column, cells: int) -> Column:
    """Cells (n, x, h) of an array of (s, d): digests ``d`` that count ``s``, 1 or -1."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("h"))

    def add(cell: Column, e: Column) -> Column:
        return F.struct((cell["n"] + e["s"]).alias("n"), cell["x"].bitwiseXOR(e["d"]).alias("x"), cell["h"].bitwiseXOR(_check(e["d"])).alias("h"))

    def all_cells(entries: Column) -> Column:
        def part(third: int) -> Column:
            mine = F.sequence(F.lit(0), F.lit(cells // 3 - 1))
            return F.transform(mine, lambda c: F.aggregate(F.filter(entries, lambda e: _cell(e["d"], third, cells) == c), empty, add))

        return F.concat(part(0), part(1), part(2))

    # As the only element of an array, the entries are worked out once and not again for every cell.
    return F.element_at(F.transform(F.array(signed), all_cells), 1)


def peeled(cells_of: Column, cells: int) -> Column:
    """Number of digests that a subtracted sketch holds; null if they can't all be recovered."""
    third = cells // 3

    def singles(sketched: Column) -> Column:
        alone = F.filter(sketched, lambda c: (F.abs(c["n"]) == 1) & (c["h"] == _check(c["x"])))
        return F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"].alias("s"), c["x"].alias("d"))))

    def take_out(sketched: Column, found: Column) -> Column:
        def less(c: Column, e: Column) -> Column:
            return F.struct((c["n"] - e["s"]).alias("n"), c["x"].bitwiseXOR(e["d"]).alias("x"), c["h"].bitwiseXOR(_check(e["d"])).alias("h"))

        def part(k: int) -> Column:
            placed = F.slice(sketched, k * third + 1, third)
            return F.transform(placed, lambda c, i: F.aggregate(F.filter(found, lambda e: _cell(e["d"], k, cells) == i), c, less))

        return F.concat(part(0), part(1), part(2))

    # Even steps look for single digests, odd ones take them out; after a step without any, nothing changes.
    nothing = F.array().cast("array<struct<s: int, d: bigint>>")
    state = F.struct(cells_of.alias("cells"), nothing.alias("found"), F.lit(0).alias("n"))

    def step(s: Column, i: Column) -> Column:
        look = F.struct(s["cells"].alias("cells"), singles(s["cells"]).alias("found"), s["n"].alias("n"))
        take = F.struct(take_out(s["cells"], s["found"]).alias("cells"), nothing.alias("found"), (s["n"] + F.size(s["found"])).alias("n"))
        return F.when(i % 2 == 0, look).when(F.size(s["found"]) == 0, s).otherwise(take)

    def result(s: Column) -> Column:
        return F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["x"] != 0)), s["n"])

    return F.aggregate(F.sequence(F.lit(0), F.lit(2 * cells // 3)), state, step, result)


def differing(a: Column, b: Column) -> Column:
    """Number of digests in only one of two arrays, from their sketches' difference."""
    sign = lambda side, s: F.transform(side, lambda d: F.struct(F.lit(s).alias("s"), d.alias("d")))
    both = F.concat(sign(a, 1), sign(b, -1))
    tries = [peeled(sketch(both, cells), cells) for cells in SIZES]
    return F.coalesce(*tries, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))


def printed(of: Column) -> Column:
    """A set of digests as text: its size and the cells of one small sketch."""
    cells = sketch(F.transform(of, lambda d: F.struct(F.lit(1).alias("s"), d.alias("d"))), PRINTED_CELLS)
    return F.concat_ws("-", F.size(of), F.array_join(F.transform(cells, lambda c: F.concat(c["n"], F.lit("."), F.lower(F.hex(c["x"])))), "-"))


def _range_of(ids: Column, bounds: list[int]) -> Column:
    """Number of the range an id falls into; it rises with the id, and null ids have the lowest."""
    edges = F.array(*[F.lit(b) for b in bounds]).cast("array<double>")
    below = F.size(F.filter(edges, lambda b: b <= ids.cast("double")))
    low, high = F.get(edges, below - 1), F.get(edges, below)
    within = F.least(F.lit(CUTS_WITHIN - 1), F.floor((ids.cast("double") - low) / (high - low) * CUTS_WITHIN))
    return F.when(ids.isNull(), -1).otherwise(below * CUTS_WITHIN + F.coalesce(within, F.lit(0)))


def with_next(rows: DataFrame, order: str, value: str) -> DataFrame:
    """``rows`` with ``next``: ``value`` of the row after each in descending ``order``, and for the last that of the first.

    Rows are ordered within ranges of ids that hold about equally many of them, whether the ids are
    dense or hashes, and only the first row of each range goes into the order of ranges.  Equal ids are
    ordered by value; null ids come last.
    """
    shares = [i / CUTS for i in range(CUTS + 1)]
    bounds = sorted({*(rows.agg(F.percentile_approx(order, shares)).first()[0] or [])})
    cut = rows.withColumn("_range", _range_of(F.col(order), bounds).cast("long"))
    falling = Window.partitionBy("_range").orderBy(F.desc_nulls_last(order), value)
    ranked = cut.withColumn("_next", F.lead(value).over(falling))
    rank = F.struct(F.coalesce(F.bitwise_not(order), F.lit((1 << 63) - 1)), value)
    # One row per range: some ten thousand however many rows there are.
    first = cut.groupBy("_range").agg(F.min_by(value, rank).alias("_first"))
    ranges = Window.orderBy(F.desc("_range"))
    heads = first.select("_range", F.coalesce(F.lead("_first").over(ranges), F.first("_first").over(ranges)).alias("_over"))
    return ranked.join(heads, "_range").withColumn("next", F.coalesce("_next", "_over")).drop("_range", "_next", "_over")


def likeness(rows: DataFrame, row: str, own: str, others: list[str]) -> DataFrame:
    """``row`` and, for every column of ``others``, the share of the digests of both that ``own`` and it have in common (both empty: 1)."""
    pairs = [(f"_own_{c}", f"_other_{c}", c) for c in others]
    sides = [side for mine, other, _ in pairs for side in (mine, other)]
    rows = rows.select(row, *[x.alias(n) for mine, other, c in pairs for n, x in ((mine, comparable(F.col(own), F.col(c))), (other, comparable(F.col(c), F.col(own))))])
    most = F.greatest(*[F.size(c) for c in sides])
    blocks = F.greatest(F.lit(1), F.ceil(most / DIGESTS_PER_BLOCK)).cast("int")
    cut = rows.select(row, *sides, blocks.alias("_blocks")).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cut = cut.select(row, *[F.filter(c, lambda d: F.pmod(d, F.col("_blocks")) == F.col("_block")).alias(c) for c in sides])
    sums = cut.groupBy(row).agg(
        *[F.sum(differing(F.col(mine), F.col(other))).alias(f"_d_{c}") for mine, other, c in pairs],
        *[F.sum(F.size(mine) + F.size(other)).alias(f"_n_{c}") for mine, other, c in pairs],
    )
    return sums.select(row, *[F.when(F.col(f"_n_{c}") == 0, 1.0).otherwise(1 - F.col(f"_d_{c}") / F.col(f"_n_{c}")).alias(c) for c in others])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and its neighbour's are.

    The edited version ends in the beginning of the next document instead of its own second half.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id", "text").withColumn("half", F.floor(F.length("text") / 2).cast("int"))
    edited = F.concat(F.left("text", F.length("text") - F.col("half")), F.left("next", F.col("half")))
    rows = rows.withColumn("edited", edited)
    made = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("near_edited"), digests(F.col("next")).alias("near_next"),
    )
    made = stored(made, "digests")
    alike = likeness(made, "row", "own", ["near_edited", "near_next"])
    prints = made.select("row", "doc_id", "n_chars", "edited_sha256", printed(F.col("own")).alias("fingerprint"), printed(F.col("near_edited")).alias("edited_fingerprint"))
    return prints.join(alike, "row").drop("row")
