"""One parsing pass over captured pages, shared by every page operator.

Spark has no HTML reader, and its ``xpath`` needs well-formed XML, which captured pages are not.
So each page is parsed exactly once, in Arrow batches with ``mapInArrow``, into small typed
columns: listing cards, gallery photo URLs, the ordered (label, value) pairs of each detail
section and, on request, each container's inner HTML.  Everything downstream (field choice,
cleaning, joins, rejects) is native Spark.  The HTML column is dropped by the pass itself, so no
shuffle ever moves page bodies.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemill.operators.html_tree import Element, inner_html, parse_html
from estatemill.operators.profile import DEFAULT_PROFILE, SiteProfile
from estatemill.schema import SECTIONS

CONTAINERS = ["results", "gallery"] + SECTIONS

CARD_TYPE = (
    "struct<card_pos:int,card_id:string,address:string,price:string,beds:string,"
    "baths:string,href:string>"
)
PAIR_TYPE = "struct<label:string,value:string>"
PAGES_AT_ONCE = 100  # parsed before their rows are handed on; bounds the memory of a task

_ARROW_CARD = pa.struct(
    [
        ("card_pos", pa.int32()),
        ("card_id", pa.string()),
        ("address", pa.string()),
        ("price", pa.string()),
        ("beds", pa.string()),
        ("baths", pa.string()),
        ("href", pa.string()),
    ]
)
_ARROW_PAIR = pa.struct([("label", pa.string()), ("value", pa.string())])


def _text_of(root: Element, pred) -> str | None:
    node = root.find(pred)
    return None if node is None else node.text()


def _cards(results: Element | None, p: SiteProfile) -> list[dict]:
    if results is None:
        return []
    out = []
    for pos, card in enumerate(results.find_all(p.card), start=1):
        anchor = card.find(p.link)
        out.append(
            {
                "card_pos": pos,
                "card_id": card.get("id"),
                "address": _text_of(card, p.address),
                "price": _text_of(card, p.price),
                "beds": _text_of(card, p.beds),
                "baths": _text_of(card, p.baths),
                "href": None if anchor is None else anchor.get(p.link_attribute),
            }
        )
    return out


def _photos(gallery: Element | None, p: SiteProfile) -> list[str | None] | None:
    if gallery is None:
        return None
    urls: list[str | None] = []
    for row in gallery.find_all(p.gallery_row):
        for card in row.find_all(p.image_card):
            image = card.find(p.image)
            if image is not None:
                urls.append(image.get(p.image_attribute))
    return urls


def _pairs(scope: Element | None, p: SiteProfile) -> list[dict] | None:
    if scope is None:
        return None
    out = []
    for pair in scope.find_all(p.pair):
        out.append({"label": _text_of(pair, p.pair_label), "value": _text_of(pair, p.pair_value)})
    return out


def extract_page(html: str | None, profile: SiteProfile = DEFAULT_PROFILE, with_html: bool = False) -> dict:
    """Everything the jobs need from one page, as plain Python values."""
    out: dict = {f"has_{c}": None for c in CONTAINERS}
    out.update({"cards": None, "raw_photos": None})
    out.update({f"{s}_pairs": None for s in SECTIONS})
    if with_html:
        out.update({c: None for c in CONTAINERS})
    if html is None:
        return out
    root = parse_html(html)
    found: dict[str, Element | None] = {
        "results": root.find(profile.results),
        "gallery": root.find(profile.gallery),
    }
    for section, matcher in profile.sections.items():
        found[section] = root.find(matcher)
    for name, node in found.items():
        out[f"has_{name}"] = node is not None
        if with_html:
            out[name] = inner_html(html, node)
    out["cards"] = _cards(found["results"], profile)
    out["raw_photos"] = _photos(found["gallery"], profile)
    for section in SECTIONS:
        scope = found[section]
        if scope is not None and section in profile.agent_sections:
            agent = scope.find(profile.agent_card)
            out[f"{section}_pairs"] = [] if agent is None else _pairs(agent, profile)
        else:
            out[f"{section}_pairs"] = _pairs(scope, profile)
    return out


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``rows`` at a time, keeping no batch longer than needed."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch


def _extract_schema(with_html: bool) -> tuple[str, pa.Schema]:
    ddl = [f"has_{c} boolean" for c in CONTAINERS]
    arrow = [(f"has_{c}", pa.bool_()) for c in CONTAINERS]
    ddl += [f"cards array<{CARD_TYPE}>", "raw_photos array<string>"]
    arrow += [("cards", pa.list_(_ARROW_CARD)), ("raw_photos", pa.list_(pa.string()))]
    for s in SECTIONS:
        ddl.append(f"{s}_pairs array<{PAIR_TYPE}>")
        arrow.append((f"{s}_pairs", pa.list_(_ARROW_PAIR)))
    if with_html:
        ddl += [f"{c} string" for c in CONTAINERS]
        arrow += [(c, pa.string()) for c in CONTAINERS]
    return ", ".join(ddl), pa.schema(arrow)


def extract_pages(
    pages: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    with_html: bool = False,
) -> DataFrame:
    """Parse each page once; keep every column but ``html`` and add the extracted columns.

    Added: ``has_<container>`` flags (NULL when html is NULL), ``cards`` (listing cards inside
    the results container, numbered from 1), ``raw_photos`` (first image source of each gallery
    image card, NULL without gallery), ``<section>_pairs`` (ordered label/value pairs; for agent
    sections only those of the first agent card) and, with ``with_html``, each container's inner
    HTML.  A page is independent of every other, so this is a narrow, per-partition step.
    """
    keep = [f for f in pages.schema.fields if f.name != "html"]
    keep_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    extra_ddl, extra_arrow = _extract_schema(with_html)
    keep_names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, PAGES_AT_ONCE):
            rows = [extract_page(h.as_py(), profile, with_html) for h in part.column("html")]
            arrays = [part.column(n) for n in keep_names]
            for field in extra_arrow:
                arrays.append(pa.array([r[field.name] for r in rows], type=field.type))
            yield pa.RecordBatch.from_arrays(
                arrays, names=keep_names + [f.name for f in extra_arrow]
            )

    ship_by_value()
    return pages.mapInArrow(run, f"{keep_ddl}, {extra_ddl}")


def ship_by_value(*functions: Callable) -> None:
    """Send this package's code, and the modules of ``functions``, to Python workers with each task.

    Workers then need no installed copy of them, wherever the driver was started.
    """
    import estatemill

    for module in (estatemill, *(sys.modules[f.__module__] for f in functions)):
        if module.__name__ != "__main__":  # sent by value anyway
            cloudpickle.register_pickle_by_value(module)


def first_pair_value(pairs: str, labels: list[str]):
    """Value of the first pair whose trimmed, lower-cased label is in ``labels``, else ''."""
    wanted = F.array(*[F.lit(l) for l in labels]) if labels else F.array().cast("array<string>")
    naming = F.filter(
        F.col(pairs),
        lambda p: F.array_contains(
            wanted, F.lower(F.regexp_replace(p["label"], LABEL_TRIM, ""))
        ),
    )
    return F.coalesce(F.get(naming, 0)["value"], F.lit(""))


# Leading and trailing white space of a label, Unicode spaces included.
LABEL_TRIM = r"(?U)^\s+|\s+$"
