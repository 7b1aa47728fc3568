"""Strict reading of JSON texts with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the last match on: text outside strings and whole strings, then a number.
_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def single_json(text: Column) -> Column:
    """The VARIANT of a text that is exactly one JSON value; NULL for anything else.

    The parser itself stops after the first value.  The text is therefore parsed as the first
    element of an array whose second is the text's own digest, which must come back as such.
    """
    digest = F.md5(text.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.try_variant_get(wrapped, "$[0]", "variant"))


def numbers_as_written(text: Column) -> Column:
    """A JSON text with its numbers in quotes, so that reading them as text changes no digit."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')
