"""JSON parsing and typed access on top of Spark's VARIANT type.

A text is parsed as the first element of an array whose second one is the text's own digest.
Text after the first JSON value could close the array early, but not with that digest.
Typed getters coerce quoted numbers (``"2"`` reads as 2) and return NULL for JSON null,
absent keys, booleans and values that do not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once.

    Catalyst inlines projected expressions into later filters and projections; binding
    through a lambda keeps an expensive value (a JSON parse) from being recomputed for
    every reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def with_digest(text: Column, digest: Column) -> Column:
    """VARIANT of the array that holds ``text`` and its digest, NULL when that isn't JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))


def _begins_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def strict_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object (white space aside), else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    digest = F.md5(text)

    def one_object(a):
        whole = (F.array_size(a) == 2) & (F.get(a, 1).try_cast("string") == digest)
        return F.when(_begins_object(text) & whole, F.get(a, 0))
    return let(with_digest(text, digest).try_cast("array<variant>"), one_object)


def is_strict_object(text: Column, digest: Column, parsed: Column) -> Column:
    """True when :func:`strict_object` of ``text`` has a value; ``parsed`` is its :func:`with_digest`."""
    whole = (_get(parsed, "$[1]", "string") == digest) & _get(parsed, "$[2]").isNull()
    return F.coalesce(_begins_object(text) & whole, F.lit(False))


def _get(v: Column, path: str, type_name: str | None = None) -> Column:
    return F.try_variant_get(v, path, type_name or "variant")


def json_string(v: Column, path: str) -> Column:
    """Value at ``path`` as text; strings unquoted, other values as JSON text."""
    return _get(v, path, "string")


def _number(v: Column, path: str, type_name: str) -> Column:
    """A number at ``path``; the plain getter would read ``true`` as 1."""
    return F.when(F.schema_of_variant(_get(v, path)) != "BOOLEAN", _get(v, path, type_name))


def json_long(v: Column, path: str) -> Column:
    return _number(v, path, "bigint")


def json_int(v: Column, path: str) -> Column:
    return _number(v, path, "int")


def json_decimal(v: Column, path: str, precision: int = 16, scale: int = 2) -> Column:
    """Exact decimal: JSON numbers keep their digits, no float round trip."""
    return _number(v, path, f"decimal({precision},{scale})")


def json_present(v: Column, path: str) -> Column:
    """True when the key exists and is not JSON null."""
    x = F.try_variant_get(v, path, "variant")
    return x.isNotNull() & ~F.is_variant_null(x)


def json_is_integral(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")).isin(*_INTEGRAL), F.lit(False))


def json_text(v: Column) -> Column:
    """Serialise a VARIANT (or map of variants) back to compact JSON text."""
    return F.to_json(v)


def json_value_text(v: Column) -> Column:
    """A single JSON value as text: strings unquoted, JSON null as NULL."""
    return v.cast("string")


def object_keys_kept(obj_map: Column, keys_csv: Column) -> Column:
    """Keep only the map keys named in a comma list, matched exactly (no trimming)."""
    keys = F.split(keys_csv, ",", -1)
    return F.map_filter(obj_map, lambda k, _v: F.array_contains(keys, k))


def parse_object_map(text: Column) -> Column:
    """JSON object text to ``map<string, variant>``; NULL unless the text is an object."""
    return F.try_parse_json(text).try_cast("map<string,variant>")


def map_get(obj_map: Column, key: str | Column, type_name: str = "string") -> Column:
    """Typed value of one key of a ``map<string, variant>``; NULL when absent or JSON null."""
    value = F.try_element_at(obj_map, F.lit(key) if isinstance(key, str) else key)
    return json_string(value, "$") if type_name == "string" else _number(value, "$", type_name)
