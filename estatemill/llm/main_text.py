"""The article of a web page, without the page around it.

Markup settles most of a page: text in an article or main element is the article, unless it stands
in a menu, form, advert, comment or the like.  Pages without such an element leave text that
markup says nothing about.  There, what a site repeats gives the answer.  The words outside the
articles of a host's pages are joined to streams, their suffixes are sorted, and neighbours that
agree in their first words and come from different pages are long repeated runs: boilerplate.  A
block that such runs mostly cover is dropped, and the unique ones are kept.

Notices and sign-up passages also stand inside articles, so all runs of each block there are looked
up too.  Blocks that different articles of a host repeat are dropped, unless they are most of the
article: then it is another version of one, not boilerplate.

Nearly all runs of articles are unique.  Shortened hashes of all runs, less than two bytes each, are compared
first; only runs whose short hash occurs again go on to the exact comparison.  An article that a host
has several times is compared once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.batches import add_columns
from estatemill.operators.pages import PAGES_AT_ONCE, ship_by_value, slices
from estatemill.sources.tables import stored, table_path

RUN_WORDS = 8
RUNS_AT_ONCE = 1 << 22  # runs of a task that are sorted together
BUCKET_BITS = 11
SPARE_BITS = 7  # of a short hash, beyond those that number all runs: fewer than one in 100 unique runs share theirs with another
SLOTS = 1 << 16  # bits of the filter per bucket, 16 MB in all; when it fills up, more runs are compared exactly and none is missed
MOST_COPIED = 1 << 19  # articles with copies that are told to all tasks; copies of others are compared like any article

ARTICLE = {"article", "main"}
NEVER = {"script", "style", "template", "noscript", "iframe", "svg", "math", "object", "canvas", "head", "title", "audio", "video"}
AROUND = {"nav", "footer", "aside", "form", "select", "button", "textarea", "dialog", "menu", "label"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CLOSED_BY_BLOCK = {"p"}
# What a new item ends, and the element up to which it is looked for.
ITEMS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",))}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar"}
# Class and id words of what stands around an article.
AROUND_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"masthead|site-header|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|"
    r"share|sharing|social|related|recommend\w*|comments?|replies|disqus|login|search|pagination)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Those that an article itself may have if it is a reader's comment or a teaser of another article.
OTHER_ARTICLE = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply|related|recommend\w*|promo\w*|sponsor\w*|advert\w*|ads?)(?:$|[\s_-])", re.IGNORECASE)
# Words that go with those above in the name of one thing: "share-buttons", but not "login-systems".
WITH_AROUND_WORDS = set(
    "area articles bar block blocks bottom box btn button buttons card cards col column container content entry form footer header icons inner inline "
    "item items left link links list main more outer page panel post posts primary right row secondary section site slot small stories text title top unit "
    "us wrap wrapper".split()
)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
CUT_TAG = re.compile(r"<[!/?a-zA-Z][^<>]*\Z")


def names_what_stands_around(names: str) -> bool:
    """Whether a class or id, taken as a whole, names something like a share bar or a newsletter form."""
    for name in names.lower().split():
        words = [w for w in re.split("[_-]+", name) if w]
        if any(AROUND_WORDS.search(w) for w in words) and all(w in WITH_AROUND_WORDS or w.isdigit() or AROUND_WORDS.search(w) for w in words):
            return True
    return False


class PageText(HTMLParser):
    """Blocks of a page in order, each with where it stands: ``main``, ``around`` or ``open``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.open: list[tuple[str, str]] = []  # tag and place of each open element
        self.words: list[str] = []
        self.place = "open"
        self.found = False  # whether an article was met

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.place, text))
        self.words = []

    def place_of(self, tag: str, attrs: list) -> str:
        inside = self.open[-1][1] if self.open else "open"
        if inside == "never" or tag in NEVER:
            return "never"
        values = {k: v or "" for k, v in attrs}
        if "hidden" in values or values.get("aria-hidden") == "true" or HIDDEN.search(values.get("style", "")):
            return "never"
        names = f"{values.get('class', '')} {values.get('id', '')}"
        if tag in ARTICLE or values.get("role") in ("main", "article"):
            # Forms and layout classes such as "content-sidebar-wrap" often hold the article, so what they
            # say doesn't count for it.  Further articles inside them are comments or teasers.
            whole = tag == "main" or values.get("role") == "main"
            if whole or (not OTHER_ARTICLE.search(names) and (inside != "around" or (not self.found and not self.firmly_around()))):
                self.found = True
                return "main"
            return "around"
        if inside == "around":
            return inside
        named = tag not in ("html", "body") and AROUND_WORDS.search(names) and (inside != "main" or names_what_stands_around(names))
        if tag == "form" and inside in ("open", "form") and not named:
            return "form"
        if tag in AROUND or named or values.get("role") in ROLES:
            return "around"
        if tag == "header":
            return "head" if inside == "main" else "around"
        if inside == "head":
            return "main" if tag in HEADINGS else "head"
        return inside

    def firmly_around(self) -> bool:
        """Whether an open element can't hold the page's article, whatever its classes."""
        return any(tag in AROUND - {"form"} for tag, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.flush()
            if self.open and self.open[-1][0] in CLOSED_BY_BLOCK:
                self.open.pop()
            self.close_item(tag)
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag not in VOID:
            self.open.append((tag, self.place_of(tag, attrs)))
            self.turn()

    def close_item(self, tag: str) -> None:
        """End the list item or row that a new one follows, if its end tag was left out."""
        closed, within = ITEMS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in within:
                return
            if self.open[at][0] in closed:
                del self.open[at:]
                return

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None and (tag in BLOCKS or not any(t in BLOCKS for t, _ in self.open[at:])):
            del self.open[at:]
            self.turn()

    def turn(self) -> None:
        """Note where the text that follows stands; a block never spans two places."""
        place = self.open[-1][1] if self.open else "open"
        place = "around" if place == "head" else place
        if place != self.place:
            if place != "never" and self.place != "never":
                self.flush()
            self.place = place

    def handle_data(self, data: str) -> None:
        if self.place != "never":
            self.words.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """Blocks of a page; without an article or main element none is ``main``, with one none is ``open``."""
    page = PageText()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.flush()
    places = {place for place, _ in page.blocks}
    # A form counts as such only beside other text: some sites wrap the whole page in one.
    left = "main" if "main" in places else "open" if "open" in places else "form"
    return [("open" if place == left == "form" else place if place == left else "around", text) for place, text in page.blocks]


def _taken_apart(html: str | None) -> dict:
    texts, is_open, stream, owner = [], [], [], []
    for place, text in page_blocks(html):
        if place != "around":
            texts.append(text)
            is_open.append(place == "open")
        if place != "main":
            words = text.lower().split()
            stream += [xxhash.xxh64_intdigest(w) - (1 << 63) for w in words]
            owner += [len(texts) - 1 if place == "open" else -1] * len(words)
    return {"texts": texts, "is_open": is_open, "stream": stream, "owner": owner}


def runs(words: np.ndarray) -> np.ndarray:
    """Hash of the ``RUN_WORDS`` words from each place of a stream on."""
    if len(words) < RUN_WORDS:
        return np.empty(0, np.int64)
    mixed = np.zeros(len(words) - RUN_WORDS + 1, np.uint64)
    for i in range(RUN_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words.view(np.uint64)[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def article_runs(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each different run of every block of some articles: page and block it stands in, its hash, and how many the block has."""
    blocks = [t.lower().split() for texts in pages for t in texts]
    size = np.array([len(b) for b in blocks], np.int64)
    page = np.repeat(np.arange(len(pages)), [len(texts) for texts in pages])
    number = np.concatenate([*(np.arange(len(texts)) for texts in pages), np.empty(0, np.int64)])
    found = runs(np.fromiter((xxhash.xxh64_intdigest(w) for b in blocks for w in b), np.uint64, size.sum()).view(np.int64) ^ np.int64(-1 << 63))
    block = np.repeat(np.arange(len(blocks)), size)
    inside = block[: len(found)] == block[RUN_WORDS - 1 :][: len(found)]
    found, block = found[inside], block[: len(found)][inside]
    order = np.lexsort((found, block))
    found, block = found[order], block[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (block[1:] != block[:-1])][: len(found)]
    found, block = found[new], block[new]
    return page[block], number[block], found, np.bincount(block, minlength=len(blocks))[block]


def short_hashes(host: np.ndarray, run: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of a host, and ``bits`` more bits of its hash."""
    mixed = (run.view(np.uint64) ^ (host.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BUCKET_BITS - bits)
    return (mixed >> np.uint64(bits)).view(np.int64), (mixed & np.uint64((1 << bits) - 1)).view(np.int64)


def pack_sorted(values: np.ndarray, bits: int) -> bytes:
    """Ascending numbers of ``bits`` bits: their upper parts as steps in a row of bits, the lower parts as they are."""
    low = max(0, bits - BUCKET_BITS)
    steps = np.zeros(len(values) + (1 << (bits - low)), np.uint8)
    steps[(values >> low) + np.arange(len(values))] = 1
    return np.packbits(np.concatenate([steps, (values[:, None] >> np.arange(low) & 1).astype(np.uint8).ravel()])).tobytes()


def unpack_sorted(data: bytes, size: int, bits: int) -> np.ndarray:
    low = max(0, bits - BUCKET_BITS)
    found, ends = np.unpackbits(np.frombuffer(data, np.uint8)), size + (1 << (bits - low))
    upper = np.flatnonzero(found[:ends]) - np.arange(size)
    return upper << low | found[ends : ends + size * low].reshape(size, low) @ (1 << np.arange(low))


def _packed(bucket: np.ndarray, short: np.ndarray, page: np.ndarray, bits: int) -> pa.RecordBatch:
    """Short hashes by bucket; those that different pages have are there twice."""
    whole = bucket << bits | short
    order = np.argsort(whole)
    whole, page = whole[order], page[order]
    first = np.flatnonzero(np.r_[True, whole[1:] != whole[:-1]])
    whole = np.repeat(whole[first], 1 + (np.minimum.reduceat(page, first) < np.maximum.reduceat(page, first)))
    ends = np.searchsorted(whole >> bits, np.arange((1 << BUCKET_BITS) + 1))
    filled = np.flatnonzero(np.diff(ends))
    packed = [pack_sorted(whole[ends[b] : ends[b + 1]] & ((1 << bits) - 1), bits) for b in filled]
    columns = [pa.array(filled.astype(np.int32)), pa.array(np.diff(ends)[filled].astype(np.int32)), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "size", "short"])


def _slots(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for a short hash."""
    return short % SLOTS, (short * 0x9E3779B1 >> 16) % SLOTS


def _possible_repeats(pages: DataFrame) -> DataFrame:
    """Runs of the articles of ``pages`` that may occur on another page; all that do are among them."""
    n_runs = pages.agg(F.sum(F.size("stream") + F.length(F.array_join("article", " ")) / 5)).first()[0] or 0
    bits = max(BUCKET_BITS, int(n_runs).bit_length() + SPARE_BITS - BUCKET_BITS)

    def all_short_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches, PAGES_AT_ONCE):
            host, page = (part.column(i).to_numpy() for i in (0, 1))
            around = [runs(np.array(s, np.int64)) for s in part.column(2).to_pylist()]
            of, _, inside, _ = article_runs(part.column(3).to_pylist())
            of = np.r_[np.repeat(np.arange(len(host)), [len(r) for r in around]), of]
            held.append((*short_hashes(host[of], np.concatenate([*around, inside]), bits), page[of]))
            size += len(of)
            if size >= RUNS_AT_ONCE:
                yield _packed(*map(np.concatenate, zip(*held)), bits)
                held, size = [], 0
        if size:
            yield _packed(*map(np.concatenate, zip(*held)), bits)

    def occur_again(rows: pa.Table) -> pa.Table:
        """The bits of the filter for a bucket's short hashes that occur more than once."""
        parts = zip(rows.column("short").to_pylist(), rows.column("size").to_pylist())
        short = np.sort(np.concatenate([unpack_sorted(data, size, bits) for data, size in parts]))
        found = np.zeros(SLOTS, np.uint8)
        for slot in _slots(short[1:][short[1:] == short[:-1]]):
            found[slot] = 1
        return pa.table({"bucket": rows.column("bucket")[:1], "bits": pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())})

    short = pages.select("_host", "_page", "stream", "article").mapInArrow(all_short_hashes, "bucket int, size int, short binary")
    again = {r.bucket: bytes(r.bits) for r in short.groupBy("bucket").applyInArrow(occur_again, "bucket int, bits binary").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((1 << BUCKET_BITS, SLOTS // 8), np.uint8)
        for bucket, piece in again.items():
            known[bucket] = np.frombuffer(piece, np.uint8)
        for part in slices(batches, PAGES_AT_ONCE):
            row, host, page = (part.column(i).to_numpy() for i in (0, 1, 2))
            of, block, found, size = article_runs(part.column(3).to_pylist())
            bucket, short = short_hashes(host[of], found, bits)
            one, other = (known[bucket, slot >> 3] >> (slot & 7).astype(np.uint8) & 1 for slot in _slots(short))
            may = (one & other).astype(bool)
            of = of[may]
            columns = [row[of], host[of], page[of], found[may], block[may].astype(np.int32), size[may].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_row", "host", "page", "run", "block", "of"])

    articles = pages.filter(F.size("article") > 0).select("_row", "_host", "_page", "article")
    return articles.mapInArrow(run, "_row long, host long, page long, run long, block int, of int")


def _compared_once(pages: DataFrame) -> DataFrame:
    """``pages`` with ``article``, the texts to compare: none for open pages and for further copies of an article of the host."""
    copied = pages.filter("settled").groupBy("_host", "_page").agg(F.min("_row").alias("_first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copied = stored(copied, "copied-articles")
    told = copied.filter(F.pmod("_page", F.lit(1 + copied.count() // MOST_COPIED)) == 0)
    is_first = F.col("_first").isNull() | (F.col("_first") == F.col("_row"))
    article = F.when(F.col("settled") & is_first, F.col("texts")).otherwise(F.array())
    return pages.join(F.broadcast(told), ["_host", "_page"], "left").select("_row", "_host", "_page", "stream", article.alias("article"))


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different run of a batch of pages (host, page, stream) once, with its first and last page."""
    for batch in batches:
        host, page = (batch.column(i).to_numpy() for i in (0, 1))
        found = [runs(np.array(s, np.int64)) for s in batch.column(2).to_pylist()]
        size = [len(f) for f in found]
        run, host, page = np.concatenate([*found, np.empty(0, np.int64)]), np.repeat(host, size), np.repeat(page, size)
        order = np.lexsort((page, run, host))
        run, host, page = run[order], host[order], page[order]
        first = np.r_[True, (run[1:] != run[:-1]) | (host[1:] != host[:-1])][: len(run)]
        last = np.r_[first[1:], True][: len(run)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (host[first], run[first], page[first], page[last])], names=["host", "run", "low", "high"])


def _own_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(np.array(s, np.int64)) for s in batch.column(2).to_pylist()]
        size = [len(f) for f in found]
        columns = [np.repeat(batch.column(i).to_numpy(), size) for i in (0, 1)]
        columns += [np.concatenate([*found, np.empty(0, np.int64)]), np.concatenate([*map(np.arange, size), np.empty(0, np.int64)]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "host", "run", "at"])


def without_repeats(texts: list[str], is_open: list[bool], owner: list[int], starts: list[int]) -> list[str]:
    """Texts less the open blocks of which repeated runs, given by their starts, cover half or more.

    If no text would be left, the page is another version of one, and all of it stays.
    """
    owner_of, covered = np.array(owner), np.zeros(len(owner), bool)
    for at in starts:
        covered[at : at + RUN_WORDS] = True
    return [t for i, t in enumerate(texts) if not is_open[i] or covered[owner_of == i].mean() < 0.5] or texts


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html", url: str = "url") -> DataFrame:
    """``keep`` and ``text``, the article's blocks in page order with an empty line between them.

    Null and empty pages give an empty text.  Repeated pages are extracted each on its own.  Pages
    with the same text, apart from what markup sets around it, count as one page, whatever their
    urls; they don't make each other boilerplate.  A null or odd url makes a host of its own kind.
    """
    keep = [c for c in keep if c != "text"]
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://([^/?#:]*)", 1)))
    rows = pages.select(*keep, host.alias("_host"), F.monotonically_increasing_id().alias("_row"), F.col(html).alias("_html"))
    shape = "_found struct<texts: array<string>, is_open: array<boolean>, stream: array<long>, owner: array<int>>"
    found = add_columns(rows, "_html", shape, lambda: lambda htmls: ([_taken_apart(h) for h in htmls],), [*keep, "_host", "_row"])
    found = stored(found.select(*keep, "_host", "_row", "_found.*"), "page-blocks")
    settled = ~F.exists("is_open", lambda x: x)
    ship_by_value()
    pages = found.withColumns({"_page": F.xxhash64("texts"), "settled": settled})
    possible = stored(_possible_repeats(_compared_once(pages)), "possible-repeats")
    around = pages.select("_host", "_page", "stream").mapInArrow(_sorted_suffixes, "host long, run long, low long, high long")
    seen = around.unionByName(possible.select("host", "run", F.col("page").alias("low"), F.col("page").alias("high")))
    repeated = seen.groupBy("host", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("host", "run")
    repeated = stored(repeated, "repeated-runs")
    own = found.filter(~settled).select("_row", "_host", "stream").mapInArrow(_own_runs, "row long, host long, run long, at int")
    starts = own.join(repeated, ["host", "run"], "left_semi").groupBy(F.col("row").alias("_row")).agg(F.collect_list("at").alias("starts"))
    unsettled = found.filter(~settled).join(starts, "_row", "left").withColumn("_parts", F.struct("texts", "is_open", "owner", "starts"))

    def join_unique():
        return lambda parts: (["\n\n".join(without_repeats(p["texts"], p["is_open"], p["owner"], p["starts"] or [])) for p in parts],)

    return _articles(pages.filter("settled"), possible, repeated, keep).unionByName(add_columns(unsettled, "_parts", "text string", join_unique, keep))


def _articles(pages: DataFrame, possible: DataFrame, repeated: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``text`` of pages with an article, less the blocks of which half or more of the runs are repeated."""
    blocks = possible.join(repeated, ["host", "run"], "left_semi").groupBy("_row", "host", "page", "block", "of").count().filter("2 * count >= of")
    # Stored, so that the join knows its size and moves no texts if it is small.
    blocks = blocks.groupBy(F.col("host").alias("_host"), F.col("page").alias("_page")).agg(F.collect_set("block").alias("repeats"))
    blocks = stored(blocks, "repeated-blocks")
    own = F.filter("texts", lambda t, i: ~F.array_contains("repeats", i))
    is_most = 2 * F.length(F.array_join(own, "")) >= F.length(F.array_join("texts", ""))
    text = F.when(F.col("repeats").isNotNull() & is_most, own).otherwise(F.col("texts"))
    return pages.join(blocks, ["_host", "_page"], "left").select(*keep, F.array_join(text, "\n\n").alias("text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every captured page."""
    found = extract_main_text(spark.read.parquet(table_path(data_dir, "pages")), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
