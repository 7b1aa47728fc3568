"""Page operators: containers, cards, links, photos and the four detail sections.

Each operator takes the output of :func:`estatemill.operators.pages.extract_pages` (or raw
pages, which it parses) and stays a projection, an explode or a keyed reduction.  Section
fields are picked from the parsed (label, value) pairs with native expressions, using label
rules read from the label table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemill.functions.cleaning import compact_photos as compact_photos_col
from estatemill.operators.pages import CONTAINERS, LABEL_TRIM, extract_pages, first_pair_value
from estatemill.operators.profile import DEFAULT_PROFILE, SiteProfile
from estatemill.sources.tables import stored
from estatemill.schema import CARD_FIELDS, SECTION_FIELDS, SECTIONS, WIRE_FIELDS

PAGE_KEY = ["crawl_id", "url", "fetched_at"]


def label_rules(field_labels: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Normalised labels naming each (section, field), from the label table.

    The table is configuration that does not grow with the data: it is read whole and becomes
    part of the extraction expressions.
    """
    norm = field_labels.select(
        "section", "field", F.lower(F.regexp_replace("label", LABEL_TRIM, "")).alias("label")
    ).distinct()
    rows = norm.collect()
    rules: dict[tuple[str, str], list[str]] = {}
    for r in rows:
        rules.setdefault((r["section"], r["field"]), []).append(r["label"])
    return {k: sorted(v) for k, v in rules.items()}


def section_field_columns(rules: dict[tuple[str, str], list[str]], sections: list[str] | None = None) -> dict[str, Column]:
    """Expressions picking each section field from its ``<section>_pairs`` column.

    A field takes the value of the first pair, in document order, whose trimmed, lower-cased
    label is one of the field's labels; '' when no pair names it.  NULL when the page lacks
    the section.
    """
    out = {}
    for section in sections or SECTIONS:
        for field in SECTION_FIELDS[section]:
            value = first_pair_value(f"{section}_pairs", rules.get((section, field), []))
            out[field] = F.when(F.col(f"has_{section}"), value)
    return out


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """Identical page rows count once (a repeated capture has equal crawl, url and time)."""
    return parsed.dropDuplicates(PAGE_KEY)


def select_sections(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Inner HTML of the results container, the gallery and the four detail sections."""
    parsed = extract_pages(pages.filter(F.col("html").isNotNull()), profile, with_html=True)
    return distinct_pages(parsed.select(*PAGE_KEY, *CONTAINERS))


def _search_extracts(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    search = pages.filter(F.col("kind") == "search").select(*PAGE_KEY, "html")
    return distinct_pages(extract_pages(search, profile).select(*PAGE_KEY, "cards"))


def card_rows(search_extracts: DataFrame) -> DataFrame:
    """One row per card of each parsed search page, in document order."""
    return search_extracts.select(
        "crawl_id",
        F.col("url").alias("page_url"),
        "fetched_at",
        F.explode("cards").alias("card"),
    ).select("crawl_id", "page_url", "fetched_at", "card.*")


def explode_cards(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One record per listing card of each search page, numbered from 1 within the page."""
    return card_rows(_search_extracts(pages, profile)).select(
        "crawl_id", "page_url", "fetched_at", "card_pos", "card_id"
    )


def extract_card_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Address, price, beds, baths and link target of every card, raw text, NULL if absent."""
    return card_rows(_search_extracts(pages, profile)).select(
        "crawl_id", "page_url", "fetched_at", "card_pos", "address", "price", "beds", "baths", "href"
    )


def resolve_link(href: Column, base_url: Column) -> Column:
    """The crawl's base URL immediately followed by the href, with no normalisation."""
    return F.concat(base_url, href)


def with_links(cards: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Cards with their detail ``link``, joining the crawl's base URL on crawl_id."""
    runs = crawl_runs.select("crawl_id", "base_url")
    joined = cards.join(runs, "crawl_id", "left")
    return joined.withColumn("link", resolve_link(F.col("href"), F.col("base_url"))).drop("base_url")


def _detail_extracts(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    detail = pages.filter((F.col("kind") == "detail") & F.col("html").isNotNull()).select(*PAGE_KEY, "html")
    return extract_pages(detail, profile)


def extract_photos(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Photo URLs of each detail page's gallery, in order, duplicates kept; NULL list without gallery."""
    return distinct_pages(_detail_extracts(pages, profile).select(*PAGE_KEY, "raw_photos"))


def compact_photos(photos: DataFrame) -> DataFrame:
    """``raw_photos`` without NULL and empty URLs, as ``photos``; never NULL."""
    return photos.select(*PAGE_KEY, compact_photos_col("raw_photos").alias("photos"))


def extract_section(
    pages: DataFrame,
    field_labels: DataFrame,
    section: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Fields of one detail section for every distinct detail page that has the section."""
    rules = label_rules(field_labels.filter(F.col("section") == section))
    parsed = _detail_extracts(pages, profile).filter(F.col(f"has_{section}"))
    cols = section_field_columns(rules, [section])
    return distinct_pages(parsed.select(*PAGE_KEY, *[c.alias(f) for f, c in cols.items()]))


def detail_records(pages: DataFrame, field_labels: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per detail fetch with html: section flags, compacted photos and the 14 section fields."""
    rules = label_rules(field_labels)
    parsed = _detail_extracts(pages, profile)
    cols = section_field_columns(rules)
    return parsed.select(
        *PAGE_KEY,
        *[F.col(f"has_{s}") for s in SECTIONS],
        compact_photos_col("raw_photos").alias("photos"),
        *[c.alias(f) for f, c in cols.items()],
    )


def latest_fetch(df: DataFrame, keys: list[str], time_col: str = "fetched_at") -> DataFrame:
    """Per ``keys`` the row with the latest ``time_col``; copies of one fetch collapse too.

    A grouped ``max_by`` combines map-side, so a page fetched many times costs one row per task
    in the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.col(time_col)).alias("_r")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def attach_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join each card (with ``link``) to its crawl's latest detail fetch of that link.

    ``details`` holds one row per detail fetch with non-NULL html (``crawl_id``, ``url``,
    ``fetched_at`` and any extracted columns).  The latest fetch per (crawl, url) is taken
    first, so a card never fans out; its time becomes ``detail_fetched_at``.
    """
    return join_latest_details(cards, latest_fetch(details, ["crawl_id", "url"]))


def join_latest_details(cards: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join cards to detail records that are already one row per (crawl_id, url).

    Both sides grow with the data, so no broadcast is forced; adaptive execution may still
    choose one when a side turns out small at run time.
    """
    latest = latest.withColumnRenamed("fetched_at", "detail_fetched_at")
    cond = (F.col("c.crawl_id") == F.col("d.crawl_id")) & (F.col("c.link") == F.col("d.url"))
    joined = cards.alias("c").join(latest.alias("d"), cond, "left")
    detail_cols = [c for c in latest.columns if c not in ("crawl_id", "url")]
    return joined.select("c.*", *[F.col(f"d.{c}") for c in detail_cols])


def page_records(pages: DataFrame, field_labels: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, carry: Sequence[str] = ()) -> DataFrame:
    """Every search fetch and every detail fetch with html, parsed once, as one table.

    Columns: ``crawl_id, kind, url, fetched_at``, the search page's ``cards``, the detail
    page's section flags, compacted ``photos`` and 14 raw section fields.  Reading both kinds
    in one scan and one parse means the page table, the largest input, is read only once.
    The columns of ``pages`` named in ``carry`` come last.
    """
    rules = label_rules(field_labels)
    wanted = pages.filter((F.col("kind") == "search") | ((F.col("kind") == "detail") & F.col("html").isNotNull()))
    parsed = extract_pages(wanted.select("crawl_id", "kind", "url", "fetched_at", "html", *carry), profile)
    cols = section_field_columns(rules)
    return parsed.select(
        "crawl_id",
        "kind",
        "url",
        "fetched_at",
        "cards",
        *[F.col(f"has_{s}") for s in SECTIONS],
        compact_photos_col("raw_photos").alias("photos"),
        *[c.alias(f) for f, c in cols.items()],
        *carry,
    )


def cards_and_details(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Cards of each search url's latest fetch attached to the latest fetch of their detail page.

    One reduction to the latest fetch per (crawl_id, kind, url) serves both kinds.  It is stored
    once, and the search and detail branches read it, so no page is parsed twice.
    """
    latest = stored(latest_fetch(records, ["crawl_id", "kind", "url"]), "latest-pages")
    search = latest.filter(F.col("kind") == "search").select("crawl_id", "url", "fetched_at", "cards")
    cards = with_links(card_rows(search), crawl_runs)
    details = latest.filter(F.col("kind") == "detail").drop("kind", "cards")
    return join_latest_details(cards, details)


def merge_sections(attached: DataFrame) -> DataFrame:
    """One 20-field raw listing per card that has a detail page, in wire order.

    Card fields come only from the card and each section supplies only its own contract fields,
    so a section can never overwrite a card field.  Values are raw, before cleaning.
    """
    with_page = attached.filter(F.col("detail_fetched_at").isNotNull())
    return with_page.select("crawl_id", "page_url", "card_pos", *WIRE_FIELDS)


__all__ = [
    "CARD_FIELDS",
    "attach_details",
    "cards_and_details",
    "join_latest_details",
    "page_records",
    "compact_photos",
    "detail_records",
    "explode_cards",
    "extract_card_fields",
    "extract_photos",
    "extract_section",
    "label_rules",
    "latest_fetch",
    "merge_sections",
    "resolve_link",
    "select_sections",
    "with_links",
]
