"""Strict JSON parsing and JSON Schema validation as column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import all_of, any_of

# Keywords that annotate a schema and do not affect validation.
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
)
# Keywords that are only evaluated as part of ``$ref``, ``if`` or ``contains``.
_AUXILIARY_KEYWORDS = (
    "$defs",
    "definitions",
    "then",
    "else",
    "minContains",
    "maxContains",
)
# Spark variant type name prefixes for each JSON type.
_TYPE_NAMES = {
    "null": ("VOID",),
    "boolean": ("BOOLEAN",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string": ("STRING",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}
# Range and size keywords, mapped to the JSON type they apply to and their comparison operator.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant. Return null unless the text is exactly one JSON value."""
    # The parser stops after the first value, so append a sentinel that it must reach to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )

    def unwrap(values: Column) -> Column:
        return F.when(F.get(values, 1).try_cast("string") == F.md5(text), values[0])

    return _evaluate_once(wrapped.try_cast("array<variant>"), unwrap)


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether a variant is valid against a JSON Schema. Return false for SQL NULL.

    Supports type, constant, bound, pattern, item and property keywords, schema composition, conditionals, and ``$ref``
    within the same document. Unsupported keywords and circular references raise ``ValueError`` instead of being
    silently ignored.
    """
    return _matches_subschema(value, schema, {"#": schema})


def _matches_subschema(
    value: Column, schema: Mapping | bool, entered: Mapping[str, Mapping | bool]
) -> Column:
    """Validate against a subschema. ``entered`` holds the root schema (``#``) and the refs followed to ``schema``."""

    def is_valid(typed: Column) -> Column:
        if isinstance(schema, bool):
            return F.lit(schema)
        constraints = (
            keyword
            for keyword in schema
            if keyword not in _ANNOTATION_KEYWORDS + _AUXILIARY_KEYWORDS
        )
        return all_of(
            _matches_keyword(typed, keyword, schema, entered) for keyword in constraints
        )

    def validate_variant(variant: Column) -> Column:
        typed = F.struct(
            variant.alias("value"), F.schema_of_variant(variant).alias("type")
        )
        return variant.isNotNull() & _evaluate_once(typed, is_valid)

    return _evaluate_once(value, validate_variant)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _is_json_type(typed: Column, json_type: str) -> Column:
    if json_type == "integer":
        # Spark infers the smallest scale that fits a decimal, so whole numbers have scale 0.
        is_whole_double = (typed["type"] == "DOUBLE") & (
            typed["value"].try_cast("double") % 1 == 0
        )
        return _is_json_type(typed, "number") & (
            typed["type"].rlike(r"BIGINT|,0\)") | is_whole_double
        )
    return any_of(map(typed["type"].startswith, _TYPE_NAMES[json_type]))


def _resolve_ref(
    reference: str, entered: Mapping[str, Mapping | bool]
) -> Mapping | bool:
    if reference in entered or not reference.startswith("#/"):
        raise ValueError(
            f"The $ref {reference!r} leads back to itself or is no path within the document"
        )
    node = entered["#"]
    for token in unquote(reference).split("/")[1:]:
        try:
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
        except (LookupError, TypeError, ValueError):
            raise ValueError(f"The $ref {reference!r} leads nowhere") from None
    return node


def _is_multiple(value: Column, divisor: float) -> Column:
    """Check divisibility, using decimals where the value fits since 0.3 is not a multiple of 0.1 in floating point."""
    exact = value.try_cast("decimal(38,12)")
    approx = value.try_cast("double")
    return F.when(
        exact.cast("double") == approx, exact % Decimal(str(divisor)) == 0
    ).otherwise(approx % divisor == 0)


def _matches_keyword(
    typed: Column, keyword: str, schema: Mapping, entered: Mapping[str, Mapping | bool]
) -> Column:
    value = typed["value"]
    arg = schema[keyword]
    matches = partial(_matches_subschema, entered=entered)
    text, items, members = map(
        value.try_cast, ("string", "array<variant>", "map<string,variant>")
    )

    def equals(constant) -> Column:
        return F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(constant))))

    def is_allowed_property(member: Column) -> Column:
        is_declared = member["key"].isin(list(schema.get("properties", {})))
        matches_pattern = any_of(
            map(member["key"].rlike, schema.get("patternProperties", {}))
        )
        return is_declared | matches_pattern | matches(member["value"], arg)

    def matches_pattern_properties(member: Column) -> Column:
        return all_of(
            ~member["key"].rlike(regex) | matches(member["value"], subschema)
            for regex, subschema in arg.items()
        )

    def has_keys(names: list[str]) -> Column:
        return F.size(F.array_except(F.lit(list(names)), F.map_keys(members))) == 0

    if keyword in _BOUND_KEYWORDS:
        json_type, compare = _BOUND_KEYWORDS[keyword]
        sizes = {
            "string": F.length(text),
            "array": F.size(items),
            "object": F.size(members),
        }
        return ~_is_json_type(typed, json_type) | compare(
            sizes.get(json_type, value.try_cast("double")), arg
        )
    match keyword:
        case "$ref":
            target = _resolve_ref(arg, entered)
            return _matches_subschema(value, target, {**entered, arg: target})
        case "type":
            return any_of(
                _is_json_type(typed, type_name)
                for type_name in ([arg] if isinstance(arg, str) else arg)
            )
        case "const":
            return equals(arg)
        case "enum":
            return any_of(map(equals, arg))
        case "multipleOf":
            return ~_is_json_type(typed, "number") | _is_multiple(value, arg)
        case "pattern":
            return ~_is_json_type(typed, "string") | text.rlike(arg)
        case "prefixItems":
            checks = (
                (F.size(items) <= i) | matches(F.get(items, i), subschema)
                for i, subschema in enumerate(arg)
            )
            return ~_is_json_type(typed, "array") | all_of(checks)
        case "items":
            remaining_items = F.slice(
                items, len(schema.get("prefixItems", ())) + 1, F.size(items)
            )
            return ~_is_json_type(typed, "array") | F.forall(
                remaining_items, lambda item: matches(item, arg)
            )
        case "contains":
            match_count = F.size(F.filter(items, lambda item: matches(item, arg)))
            min_contains = schema.get("minContains", 1)
            max_contains = schema.get("maxContains", F.size(items))
            return ~_is_json_type(typed, "array") | match_count.between(
                min_contains, max_contains
            )
        case "uniqueItems":
            distinct = F.array_distinct(
                F.transform(items, lambda item: F.to_json(item))
            )
            return (
                ~_is_json_type(typed, "array")
                | F.lit(not arg)
                | (F.size(distinct) == F.size(items))
            )
        case "required":
            return ~_is_json_type(typed, "object") | has_keys(arg)
        case "dependentRequired":
            return ~_is_json_type(typed, "object") | all_of(
                ~has_keys([name]) | has_keys(deps) for name, deps in arg.items()
            )
        case "propertyNames":
            names = F.map_keys(members).cast("array<variant>")
            return ~_is_json_type(typed, "object") | F.forall(
                names, lambda name: matches(name, arg)
            )
        case "patternProperties":
            return ~_is_json_type(typed, "object") | F.forall(
                F.map_entries(members), matches_pattern_properties
            )
        case "properties":
            checks = (
                members[name].isNull() | matches(members[name], subschema)
                for name, subschema in arg.items()
            )
            return ~_is_json_type(typed, "object") | all_of(checks)
        case "additionalProperties":
            return ~_is_json_type(typed, "object") | F.forall(
                F.map_entries(members), is_allowed_property
            )
        case "allOf":
            return all_of(matches(value, subschema) for subschema in arg)
        case "anyOf":
            return any_of(matches(value, subschema) for subschema in arg)
        case "oneOf":
            return sum(matches(value, subschema).cast("int") for subschema in arg) == 1
        case "if":
            matches_then, matches_else = (
                matches(value, schema.get(branch, True)) for branch in ("then", "else")
            )
            return F.when(matches(value, arg), matches_then).otherwise(matches_else)
        case "not":
            return ~matches(value, arg)
    raise ValueError(f"The JSON Schema keyword {keyword!r} is not supported")
