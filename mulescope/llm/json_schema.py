"""JSON Schema validation as Spark expressions over ``VARIANT`` columns."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Valid first characters of a serialized JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array with a ``path: keyword`` entry per violation, empty for a missing value.

    Raises ``ValueError`` for unsupported keywords, so that no rule is silently skipped.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")
    violations = [
        F.when(is_violated, F.lit(f"{path}{rule}"))
        for rule, is_violated in _build_value_checks(value, schema)
    ]
    parts = [F.array_compact(F.array(F.lit(None).cast("string"), *violations))]
    for name, subschema in schema.get("properties", {}).items():
        parts.append(
            find_schema_violations(_fields(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        items = F.coalesce(
            value.try_cast("array<variant>"), F.array().cast("array<variant>")
        )
        item_violations = F.transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        parts.append(F.array_distinct(F.flatten(item_violations)))
    return F.concat(*parts)


def _build_value_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield each non-nested rule with a condition that is true only when it is violated."""
    number = F.when(_has_type(value, "number"), value.try_cast("double"))
    text = F.when(_has_type(value, "string"), value.try_cast("string"))
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~F.array_max(
            F.array(*[_has_type(value, name) for name in allowed_types])
        )
    if "enum" in schema:
        choices = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        yield ": enum", ~F.to_json(value).isin(choices)
    for keyword, actual in (("minimum", number), ("minLength", F.length(text))):
        if keyword in schema:
            yield f": {keyword}", actual < schema[keyword]
    for keyword, actual in (("maximum", number), ("maxLength", F.length(text))):
        if keyword in schema:
            yield f": {keyword}", actual > schema[keyword]
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    field_names = F.map_keys(_fields(value))
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.array_contains(field_names, name)
    if not isinstance(
        allow_additional := schema.get("additionalProperties", True), bool
    ):
        raise ValueError("additionalProperties must be true or false")
    if not allow_additional:
        known_fields = list(schema.get("properties", ()))
        yield ": additionalProperties", F.exists(
            field_names, lambda name: ~name.isin(known_fields)
        )


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.substring(F.to_json(value), 1, 1).isin(
        list(_FIRST_CHARS_BY_TYPE[type_name])
    )
