"""JSON Schema validation as a column expression over variants.

The keywords that tool definitions commonly use are checked at any depth: ``type``, ``enum``, ``minimum``,
``maximum``, ``required``, ``properties``, ``additionalProperties`` and ``items``. Others are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    length,
    lit,
    map_entries,
    map_keys,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from forecourt.llm.expressions import let, true_condition_names

_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"

# JSON type by the first character of the serialised value; any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` against the JSON string ``schema``; return sorted violations like ``$.limit: maximum``.

    The value is traversed breadth-first. A null value, or a schema that is null or invalid JSON, gives no violations.
    """

    def validate_level(state: Column, _: Column) -> Column:
        nodes = F.filter(
            state["nodes"],
            lambda node: node["value"].isNotNull() & node["schema"].isNotNull(),
        )
        violations = concat(state["faults"], flatten(transform(nodes, _validate_node)))
        return struct(
            flatten(transform(nodes, _get_child_nodes)).alias("nodes"),
            violations.alias("faults"),
        )

    root = _make_node(lit("$"), value, try_parse_json(schema))
    initial_state = struct(
        array(root).alias("nodes"), array().cast("array<string>").alias("faults")
    )
    # The number of opening braces is an upper bound on the schema's nesting depth.
    levels = sequence(
        lit(0), zeroifnull(length(schema) - length(replace(schema, lit("{"))))
    )
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state["faults"])
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_schema_keyword(node: Column, name: str, sql_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", sql_type)


def _cast_node_value(node: Column, sql_type: str) -> Column:
    return try_variant_get(node["value"], "$", sql_type)


def _validate_node(node: Column) -> Column:
    def check_keywords(json_text: Column) -> Column:
        json_type = coalesce(
            *(
                when(json_text.startswith(char), name)
                for char, name in _JSON_TYPE_BY_FIRST_CHAR.items()
            ),
            lit("number"),
        )
        number = when(json_type == "number", json_text.try_cast("double"))
        actual_types = array(
            json_type, when(number % 1 == 0, "integer").otherwise(json_type)
        )
        allowed_types = coalesce(
            _get_schema_keyword(node, "type", "array<string>"),
            array(_get_schema_keyword(node, "type", "string")),
        )
        enum_values = transform(
            _get_schema_keyword(node, "enum", _ARRAY_TYPE),
            lambda enum_value: to_json(enum_value),
        )
        missing_keys = array_except(
            _get_schema_keyword(node, "required", "array<string>"),
            map_keys(_cast_node_value(node, _OBJECT_TYPE)),
        )
        return true_condition_names(
            unexpected=to_json(node["schema"]) == "false",
            type=~arrays_overlap(allowed_types, actual_types),
            enum=~array_contains(enum_values, json_text),
            minimum=number < _get_schema_keyword(node, "minimum", "double"),
            maximum=number > _get_schema_keyword(node, "maximum", "double"),
            required=size(missing_keys) > 0,
        )

    failed_keywords = let(to_json(node["value"]), check_keywords)
    return transform(
        failed_keywords, lambda keyword: concat(node["path"], lit(": "), keyword)
    )


def _get_child_nodes(node: Column) -> Column:
    def make_property_node(entry: Column) -> Column:
        declared_schema = try_element_at(
            _get_schema_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        schema = coalesce(
            declared_schema,
            _get_schema_keyword(node, "additionalProperties", "variant"),
        )
        return _make_node(
            concat(node["path"], lit("."), entry["key"]), entry["value"], schema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    properties = transform(
        map_entries(_cast_node_value(node, _OBJECT_TYPE)), make_property_node
    )
    items = transform(_cast_node_value(node, _ARRAY_TYPE), make_item_node)
    return coalesce(properties, items, array())
