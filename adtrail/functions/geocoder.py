"""Reading reverse-geocoder responses with Spark's VARIANT functions.

A response body is parsed once with ``try_parse_json``; a body that is not
valid JSON becomes null. Type tests use the variant's own type, so an object is
never confused with a string that merely looks like one, a non-object array
entry is skipped without losing its neighbours, and a numeric status may be a
JSON number or numeric text.

Paths read:

* ``status``: success when it has an integer value other than 0.
* ``regeocode.addressComponent.businessAreas[*].name``: business-area names.
* ``regeocode.pois[*].businessarea`` and ``regeocode.pois[*].type``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed_body(body: Column | str) -> Column:
    """The body as a VARIANT, or null when it is not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    # Followed in an array by a number that the body can't know, so that any text after the body makes it invalid.
    mark = F.xxhash64(c).cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "string") == mark
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def succeeded(v: Column) -> Column:
    """True when the body is an object whose ``status`` has a non-zero integer value."""
    status = F.try_variant_get(v, "$.status", "string")
    kind = _type_of(F.try_variant_get(v, "$.status", "variant"))
    numeric = F.when(status.rlike("[0-9]"), status.try_cast("double"))
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == F.lit("BOOLEAN")))
    return F.coalesce(_is_object(v) & scalar & (F.abs(numeric) >= F.lit(1)), F.lit(False))


def _non_empty_object(v: Column, path: str) -> Column:
    entries = F.try_variant_get(v, path, "map<string,variant>")
    return F.coalesce(F.size(entries) > F.lit(0), F.lit(False))


def _string_field(element: Column, field: str) -> Column:
    """The element's field when it is a JSON string, else null."""
    value = F.try_variant_get(element, f"$.{field}", "variant")
    return F.when(_type_of(value) == F.lit("STRING"), F.try_variant_get(element, f"$.{field}", "string"))


def _comma_parts(text: Column) -> Column:
    """Non-empty parts of a text split at every comma, untrimmed."""
    return F.filter(F.split(text, ",", -1), lambda p: p != F.lit(""))


def business_areas(v: Column) -> Column:
    """Business-area names of a parsed response, in order, duplicates kept.

    Each name is split at commas and empty parts are dropped. The result is
    ``[]`` for a failed response or when a level of the path is missing, not an
    object, or empty, or when ``businessAreas`` is not an array.
    """
    usable = (succeeded(v)
              & _non_empty_object(v, "$.regeocode")
              & _non_empty_object(v, "$.regeocode.addressComponent"))
    entries = F.try_variant_get(v, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    named = F.filter(entries, lambda e: _is_object(e) & _string_field(e, "name").isNotNull())
    names = F.flatten(F.transform(named, lambda e: _comma_parts(_string_field(e, "name"))))
    return F.when(usable & entries.isNotNull(), names).otherwise(F.array().cast("array<string>"))


def poi_entries(v: Column) -> Column:
    """POI objects of a successful response as ``array<struct<businessarea, type>>``.

    Each field is the POI's value when it is a JSON string ('' kept), else null.
    Non-object entries are skipped; a failed response, or one without a non-empty
    ``regeocode`` object holding a ``pois`` array, gives ``[]``.
    """
    usable = succeeded(v) & _non_empty_object(v, "$.regeocode")
    entries = F.try_variant_get(v, "$.regeocode.pois", "array<variant>")
    objects = F.filter(entries, _is_object)
    pois = F.transform(objects, lambda e: F.named_struct(
        F.lit("businessarea"), _string_field(e, "businessarea"),
        F.lit("type"), _string_field(e, "type"),
    ))
    empty = F.array().cast("array<struct<businessarea:string,type:string>>")
    return F.when(usable & entries.isNotNull(), pois).otherwise(empty)


def comma_parts(text: Column) -> Column:
    """Non-empty comma-separated parts of a name, untrimmed (public form)."""
    return _comma_parts(text)


def category_parts(text: Column) -> Column:
    """Non-empty parts of a POI ``type`` split at every ';' and ','."""
    return F.filter(F.split(text, "[;,]", -1), lambda p: p != F.lit(""))
