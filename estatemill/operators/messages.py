"""From message envelopes to accepted, typed listings.

Envelopes carry UTF-8 JSON wire records.  Decoding, parsing and classification are native
expressions: the payload is parsed once into a VARIANT and its 20 wire keys are read in one
object-to-struct step; each value still carries its JSON type, so a field of the wrong shape
marks the payload malformed without a second parse or any Python.
A bad message is labelled with a reason and set aside; it never stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.functions.json_text import numbers_as_written, single_json
from estatemill.schema import (
    KEY_COLUMNS,
    LISTING_TOPIC,
    ORDER_COLUMNS,
    TABLE_COLUMNS,
    TABLE_FIELDS,
    WIRE_FIELDS,
    WIRE_TEXT_FIELDS,
)

# JSON types a text field may hold: a string, a number (integer, decimal or floating) or null.
_SCALAR_TYPES = ["STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "VOID"]
# photos may be an array of strings (an empty array has element type VOID) or null.
_PHOTO_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>", "VOID"]

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
REJECT_REASONS = [EMPTY_PAYLOAD, MALFORMED_JSON, MISSING_KEY]


def listing_envelopes(envelopes: DataFrame, topic: str = LISTING_TOPIC) -> DataFrame:
    """Envelopes of the listing topic only; the filter reaches the Parquet scan."""
    return envelopes.filter(F.col("topic") == topic)


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One envelope per (topic, partition, offset): a message captured twice counts once."""
    return envelopes.dropDuplicates(["topic", "partition", "offset"])


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; NULL for NULL or invalid UTF-8 bytes, never an error."""
    return F.try_validate_utf8(value.cast("string"))


def json_object_text(text: Column) -> Column:
    """Text that starts with '{' and ends with '}', ignoring JSON white space around it.

    Together with a successful parse this rejects prose before or after an object.
    """
    return text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*$")


def decode_payload(envelopes: DataFrame) -> DataFrame:
    """Message bytes to text, keeping topic and the ordering columns; the key is dropped."""
    return envelopes.select(
        "topic", "partition", "offset", "timestamp", payload_text(F.col("value")).alias("payload")
    )


# The wire fields as untyped JSON values: one object-to-struct extraction per payload reads
# all 20 keys at once (exact, case-sensitive key match) instead of one lookup per field.
_WIRE_VARIANTS = "struct<" + ",".join(f"`{f}`:variant" for f in WIRE_FIELDS) + ">"


# The same fields typed as the wire schema, read in one extraction once the shapes are known.
_WIRE_TYPES = "struct<" + ",".join(
    f"`{f}`:" + ("array<string>" if f == "photos" else "string") for f in WIRE_FIELDS
) + ">"


def _field_ok(fields: Column, name: str) -> Column:
    kind = F.schema_of_variant(fields[name])
    if name == "photos":
        # An array of strings: a null element makes it an array of something else.
        photos = F.try_variant_get(fields["photos"], "$", "array<string>")
        no_null = ~F.coalesce(F.exists(photos, lambda x: x.isNull()), F.lit(False))
        return kind.isNull() | (kind.isin(_PHOTO_TYPES) & no_null)
    return kind.isNull() | kind.isin(_SCALAR_TYPES) | kind.startswith("DECIMAL(")


def classify_messages(envelopes: DataFrame) -> DataFrame:
    """Decode and parse every envelope and give it a reject reason (NULL when accepted).

    Adds ``payload`` (text), the 20 wire fields (NULL unless well-formed), ``corrupt_record``
    (the payload text when malformed, never NULL then) and ``reject_reason``, first that applies:
    ``empty_payload`` (NULL or zero bytes), ``malformed_json`` (not one JSON object with fields
    of the wire shapes, invalid UTF-8 included) and ``missing_key`` (APN or county absent, null
    or '').  JSON keys are case-sensitive and unknown keys are ignored.
    """
    text = payload_text(F.col("value"))
    empty = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    parsed = envelopes.withColumns({"payload": text, "_empty": empty})
    # A payload that is not a JSON object gives a NULL struct.
    parsed = parsed.withColumn("_v", single_json(F.col("payload")))
    parsed = parsed.withColumn("_f", F.try_variant_get(F.col("_v"), "$", _WIRE_VARIANTS))
    f = F.col("_f")
    is_object = json_object_text(F.col("payload")) & f.isNotNull()
    # One flat array of per-field checks keeps the generated code shallow.
    field_checks = F.array(*[_field_ok(f, name) for name in WIRE_FIELDS])
    shapes_ok = is_object & ~F.array_contains(field_checks, False)
    parsed = parsed.withColumn("_wf", F.coalesce(shapes_ok, F.lit(False)) & ~F.col("_empty"))
    # A number's text is read from a second parse with the numbers in quotes; few payloads need it.
    kinds = F.array(*[F.schema_of_variant(f[name]) for name in WIRE_TEXT_FIELDS])
    has_number = F.exists(kinds, lambda k: ~k.isin("STRING", "VOID"))
    text_of = F.when(has_number, single_json(numbers_as_written(F.col("payload")))).otherwise(F.col("_v"))
    parsed = parsed.withColumn("_t", F.when(F.col("_wf"), F.try_variant_get(text_of, "$", _WIRE_TYPES)))
    fields = {name: F.col("_t")[name] for name in WIRE_FIELDS}
    # Bytes that are no UTF-8 show as U+FFFD, so the text of a malformed payload is never lost.
    fields["corrupt_record"] = F.when(~F.col("_empty") & ~F.col("_wf"), F.make_valid_utf8(F.col("value").cast("string")))
    out = parsed.withColumns(fields)
    missing = F.lit(False)
    for k in KEY_COLUMNS:
        missing = missing | F.col(k).isNull() | (F.col(k) == "")
    # Filters on the reason would otherwise be rewritten into copies of the whole parse and
    # shape check; a (never true) partition-id test marks the reason non-deterministic, which
    # keeps the optimizer from pushing such filters below this projection.
    reason = (
        F.when(F.spark_partition_id() < 0, F.lit(None).cast("string"))
        .when(F.col("_empty"), F.lit(EMPTY_PAYLOAD))
        .when(~F.col("_wf"), F.lit(MALFORMED_JSON))
        .when(missing, F.lit(MISSING_KEY))
    )
    return out.withColumn("reject_reason", reason).drop("_v", "_f", "_t", "_empty", "_wf")


def parse_listings(envelopes: DataFrame) -> DataFrame:
    """Envelopes parsed against the wire schema, malformed payloads flagged, not failing."""
    c = classify_messages(envelopes)
    return c.select("partition", "offset", "timestamp", *WIRE_FIELDS, "corrupt_record")


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected messages of :func:`classify_messages` output, as two frames."""
    accepted = classified.filter(F.col("reject_reason").isNull())
    rejected = classified.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def project_properties(parsed: DataFrame) -> DataFrame:
    """Parsed, well-formed listings flattened into table order, text still unchanged."""
    return parsed.select(*TABLE_FIELDS, *ORDER_COLUMNS)


def accepted_typed_messages(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted listing messages as typed property rows with their ordering columns.

    ``dedupe`` drops envelopes captured twice; a consumer that only keeps the newest row per
    key may skip it, because identical envelopes cannot change a maximum.
    """
    env = listing_envelopes(envelopes)
    if dedupe:
        env = distinct_envelopes(env)
    accepted, _ = split_rejects(classify_messages(env))
    return type_listing(project_properties(accepted)).select(*TABLE_COLUMNS)


def message_rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages in quarantine form: stage, record id, reason and the payload text."""
    _, rejected = split_rejects(classified)
    return rejected.select(
        F.lit("message").alias("stage"),
        F.concat_ws("|", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "record_id"
        ),
        "reject_reason",
        F.coalesce("corrupt_record", "payload").alias("payload"),
    )


def encode_listings(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wire records serialised as UTF-8 JSON objects of the 20 fields, NULLs written as null."""
    keep = keep or []
    value = F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"}).cast("binary")
    return wire.select(*keep, value.alias("value"))


def message_key(apn: Column, county: Column) -> Column:
    """Message key for a listing: JSON of (APN, county), so equal keys hash alike."""
    return F.to_json(F.struct(apn.alias("APN"), county.alias("county"))).cast("binary")


__all__ = [
    "REJECT_REASONS",
    "WIRE_TEXT_FIELDS",
    "accepted_typed_messages",
    "classify_messages",
    "decode_payload",
    "distinct_envelopes",
    "encode_listings",
    "listing_envelopes",
    "message_key",
    "message_rejects",
    "parse_listings",
    "project_properties",
    "split_rejects",
]
