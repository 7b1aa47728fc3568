"""Personal data in texts: fixed patterns, and further spans judged by weak supervision.

Emails, IP addresses, payment cards and phone numbers that match a strict pattern are always
reported.  Looser patterns give further candidates (secrets, cards beside other digits, national
phone numbers, disguised emails).  Labelers that know patterns, lists of known prefixes or the
words before a candidate vote on each; expectation-maximisation estimates how reliable every
labeler is from how they agree, and a logistic classifier trained on the resulting labels decides
from a candidate's shape.  Labelers and classifier see a candidate only through a short code, so
training needs the number of candidates of each code and nothing else from the corpus.

Everything that touches texts is a column expression.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.sources.tables import stored, table_path

KINDS = ("email", "ip", "card", "phone", "secret")

# A match may start only where the one before ended or where no earlier start could reach, and
# gives nothing back; the result is the same and long runs of letters or digits take linear time.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
    "card": r"(?<![0-9])[0-9]{13,19}+(?![0-9])",
    "phone": r"(?<![0-9.])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
}
ANY_SIGN = r"[0-9@]|[\[(]at[\])]"  # every pattern needs one of these
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
CONTEXT_CHARS = 30
PERSONAL_WORDS = r"(?i)(?:token|key|secret|passw\w*|card|visa|account|phone|tel|call|fax|mail|contact)\W*$"
OTHER_WORDS = r"(?i)(?:version|isbn|doi|order|page|commit|sha\w*|hash|build)\W*$"
CARD_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
SECRET_PREFIXES = r"^(?:sk|pk|ghp|xox[bp]|AKIA|eyJ)"
MAIL_ENDINGS = r"(?:com|org|net|edu|gov|io|de|fr|es|uk)$"

SEGMENT = "struct<kind: string, text: string, code: string>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def cut(text: Column, kind: str, pattern: str, code=None) -> Column:
    """A text as segments in order: what lies between matches (no kind), and the matches."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.lit(None).cast("string")

    def pair(gap: Column, match: Column) -> Column:
        found = F.lit(kind) if code else F.when(is_valid(kind, match), F.lit(kind))
        return F.array(
            F.struct(nothing.alias("kind"), gap.alias("text"), nothing.alias("code")),
            F.struct(found.alias("kind"), match.alias("text"), (code(match, F.right(gap, F.lit(CONTEXT_CHARS))) if code else nothing).alias("code")),
        )

    return F.filter(F.flatten(F.zip_with(gaps, matches, pair)), lambda s: s["text"].isNotNull())


def candidate_code(kind: str, match: Column, before: Column) -> Column:
    """``kind|votes|shape``: five votes (+, - or 0 for none), then four digits of shape."""
    vote = lambda yes, no=None: F.when(yes, "+").when(F.lit(True) if no is None else no, "-").otherwise("0")
    none = F.lit("0")
    distinct = F.size(F.array_distinct(F.split(match, "")))
    digits = F.regexp_replace(match, "[^0-9]", "")
    shape = {
        "secret": vote(match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$") | match.rlike("^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$"), match.rlike("[a-z]{4}[_-]")),
        "card": vote(F.length(match) == 16),
        "phone": vote(F.length(digits) == 10),
        "email": vote(match.rlike(r"\.|dot")),
    }[kind]
    known = {
        "secret": vote(match.rlike(SECRET_PREFIXES), F.lit(False)),
        "card": vote(match.rlike(CARD_PREFIXES)),
        "phone": vote(digits.rlike("^[01]")),
        "email": vote(match.rlike(MAIL_ENDINGS)),
    }[kind]
    votes = [
        shape,
        known,
        vote(before.rlike(PERSONAL_WORDS), before.rlike(OTHER_WORDS)),
        vote(passes_luhn(match)) if kind == "card" else none,
        vote(distinct >= 6),
    ]
    features = [
        F.least(F.length(match).cast("int") / 8, F.lit(9)).cast("int"),
        (F.length(digits) * 4 / F.length(match)).cast("int"),
        F.least(distinct / 3, F.lit(9)).cast("int"),
        before.rlike(r"[=:#]\s*\W?$").cast("int"),
    ]
    return F.concat(F.lit(f"{kind}|"), *votes, F.lit("|"), *[f.cast("string") for f in features])


def segments(text: Column) -> Column:
    """A text as an array of segments: valid strict matches, loose candidates, and the rest."""
    whole = F.array(F.struct(F.lit(None).cast("string").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("code")))
    parts = whole
    for kind, pattern in BASE_PATTERNS.items():
        parts = _cut_rest(parts, kind, pattern, None)
    for kind, pattern in LOOSE_PATTERNS.items():
        parts = _cut_rest(parts, kind, pattern, partial(candidate_code, kind))
    return F.when(text.rlike(ANY_SIGN), parts).otherwise(whole)


def _cut_rest(whole: Column, kind: str, pattern: str, code) -> Column:
    """Cut the segments that are ordinary text so far."""

    def step(s: Column) -> Column:
        return F.when(s["kind"].isNull() & s["text"].rlike(pattern), cut(s["text"], kind, pattern, code)).otherwise(F.array(s))

    return F.flatten(F.transform(whole, step))


def vote_posteriors(counts: dict[str, float], rounds: int = 50) -> dict[str, float]:
    """Probability that a candidate is personal data, for each pattern of votes.

    Expectation-maximisation of a model in which every labeler, where it votes, is right with a
    probability of its own.  It starts from labelers that are right four times out of five.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    votes = np.array([[{"+": 1, "-": -1}.get(v, 0) for v in p] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    right, prior = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = math.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        p = 1 / (1 + np.exp(-odds))
        agree = np.where(votes > 0, p[:, None], 1 - p[:, None]) * (votes != 0) * n[:, None]
        right = np.clip((agree.sum(axis=0) + 8) / (((votes != 0) * n[:, None]).sum(axis=0) + 10), 0.05, 0.95)
        prior = min(0.95, max(0.05, float((p * n).sum() / n.sum())))
    return dict(zip(patterns, p.tolist(), strict=True))


def accepted_codes(counts: dict[str, int], steps: int = 400, rate: float = 0.5) -> list[str]:
    """Codes whose candidates the trained classifier takes for personal data."""
    if not counts:
        return []
    codes = sorted(counts)
    votes: dict[str, float] = {}
    for code in codes:
        pattern = code.split("|")[1]
        votes[pattern] = votes.get(pattern, 0) + counts[code]
    posterior = vote_posteriors(votes)
    named = [[f"{k}", *(f"{k}{i}{v}" for i, v in enumerate(shape))] for k, _, shape in (c.split("|") for c in codes)]
    names = sorted({x for row in named for x in row})
    x = np.array([[name in row for name in names] for row in named], float)
    y = np.array([posterior[c.split("|")[1]] for c in codes])
    n = np.array([counts[c] for c in codes], float)
    n /= n.sum()
    w = np.zeros(len(names))
    for _ in range(steps):
        w -= rate * (x.T @ (n * (1 / (1 + np.exp(-x @ w)) - y)) + 1e-4 * w)
    return [c for c, score in zip(codes, x @ w, strict=True) if score >= 0]


def train_on(marked: DataFrame, column: str = "segments") -> list[str]:
    """Accepted codes, from the number of candidates of each code in a column of segments."""
    codes = marked.select(F.explode(F.filter(column, lambda s: s["code"].isNotNull())).alias("s")).groupBy("s.code").count()
    return accepted_codes({r["code"]: r["count"] for r in codes.collect()})


def decided(segment: Column, accepted: list[str]) -> Column:
    """Kind of a segment after the classifier's decision; null for ordinary text."""
    return F.when(segment["code"].isNull() | segment["code"].isin(accepted), segment["kind"])


def _spans(parts: Column, accepted: list[str]) -> Column:
    """Personal data among segments as (start, -end, kind), positions being code points."""
    nothing = F.array().cast("array<struct<start: int, back: int, kind: string>>")

    def add(state: Column, s: Column) -> Column:
        end = state["at"] + F.length(s["text"])
        span = F.struct(state["at"].alias("start"), (-end).alias("back"), s["kind"].alias("kind"))
        found = F.when(decided(s, accepted).isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda state: state["found"])


def _replaced(text: Column, spans: Column) -> Column:
    """A text with its spans, sorted, replaced by their kind; of spans that overlap, the first names them all."""

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]")))))
        return F.struct(F.greatest(state["at"], -s["back"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), add, finish)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind in brackets.

    Each kind is looked for in the whole text, and again in what the kinds before it leave.  Spans
    that overlap are replaced together.  What only becomes a strict match once its neighbours are gone,
    like a card number right after a phone number, is replaced last.  Null texts stay null.
    """
    accepted = train_on(stored(docs.select(F.filter(segments(F.col(text)), lambda s: s["code"].isNotNull()).alias("segments")).filter(F.size("segments") > 0), "pii-candidates"))
    whole = F.col(text)
    strict = [F.when(whole.rlike(p), _spans(cut(whole, k, p), accepted)) for k, p in BASE_PATTERNS.items()]
    for more in ([_spans(segments(whole), accepted)], []):
        spans = F.array_sort(F.flatten(F.array_compact(F.array(*strict, *more))))
        docs = docs.withColumn(text, F.when(whole.rlike(ANY_SIGN), _replaced(whole, spans)).otherwise(whole))
    return docs


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` without the text but with ``base`` and ``spans``, arrays of (kind, start, end).

    Both are ordered by kind (as in ``KINDS``) and start; positions are code points, ``end``
    exclusive.  ``base`` holds the strict matches of each kind, ``spans`` those and the accepted
    candidates.  Null and empty texts have none.  Repeated rows each keep their own.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, "base", "spans")]
    lengths = lambda parts: F.transform(parts, lambda s: F.struct(s["kind"].alias("kind"), F.length(s["text"]).alias("length"), s["code"].alias("code")))
    none = F.array().cast("array<struct<kind: string, length: int, code: string>>")
    tracks = [F.when(F.col("_text").rlike(p), lengths(cut(F.col("_text"), k, p))).otherwise(none) for k, p in BASE_PATTERNS.items()]
    rows = docs.select(*[docs[c] for c in keep], F.coalesce(docs[text], F.lit("")).alias("_text"))
    tracks = F.when(F.col("_text").rlike(ANY_SIGN), F.array(*tracks, lengths(segments(F.col("_text"))))).otherwise(F.array(none))
    marked = rows.select(*keep, F.monotonically_increasing_id().alias("_row"), tracks.alias("_tracks"))
    marked = stored(marked, "pii")
    accepted = train_on(marked.select(F.element_at("_tracks", -1).alias("segments")))
    parts = marked.filter(F.exists(F.flatten("_tracks"), lambda s: s["kind"].isNotNull()))
    parts = parts.select("_row", F.posexplode("_tracks").alias("_track", "_parts")).select("_row", "_track", F.posexplode("_parts").alias("_at", "_part"))
    before = Window.partitionBy("_row", "_track").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    last = len(BASE_PATTERNS)
    spans = (
        parts.withColumn("end", F.sum("_part.length").over(before))
        .withColumn("kind", decided(F.col("_part"), accepted))
        .filter(F.col("kind").isNotNull() & ((F.col("_track") < last) | F.col("_part.code").isNotNull()))
        .select("_row", (F.col("_track") < last).alias("_base"), F.struct(order.alias("order"), (F.col("end") - F.col("_part.length")).alias("start"), "end", "kind").alias("s"))
    )
    tidy = lambda found: F.transform(F.array_sort(found), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = spans.groupBy("_row").agg(tidy(F.collect_list(F.when(F.col("_base"), F.col("s")))).alias("base"), tidy(F.collect_list("s")).alias("spans"))
    nothing = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return marked.join(found, "_row", "left").select(*[marked[c] for c in keep], *[F.coalesce(c, nothing).alias(c) for c in ("base", "spans")])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[(F.size("base") - F.size(F.array_remove("base.kind", k))).cast("long").alias(f"n_{k}") for k in BASE_PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
