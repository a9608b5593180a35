"""Translate layers defined with JSON Schema keywords, so existing documents load without rewriting."""

from collections.abc import Mapping
from typing import Any

# JSON types have no width, so each maps to a wide Spark type. A string's format takes precedence.
_TYPES = {
    "integer": "bigint",
    "number": "decimal(24,6)",
    "string": "string",
    "boolean": "boolean",
}
_FORMATS = {"date": "date", "date-time": "timestamp_ntz"}
_RENAMED_CONSTRAINTS = {
    "multipleOf": "multiple_of",
    "minLength": "min_length",
    "maxLength": "max_length",
}
# All other keywords are passed through, so unsupported constraints are rejected instead of silently ignored.
_ANNOTATIONS = (
    "title",
    "description",
    "examples",
    "default",
    "$comment",
    "format",
    "derivation",
)
_LAYER_SETTINGS = {
    "description": "purpose",
    "extends": "extends",
    "primary_key": "key",
    "sla_freshness_minutes": "freshness_minutes",
}


def uses_json_schema(entry: Mapping[str, Any]) -> bool:
    """Return whether a layer entry uses ``properties`` or ``quality_rules`` instead of columns and rules."""
    return any(
        keyword in entry
        for keyword in ("properties", "additional_properties", "quality_rules")
    )


def translate_layer(entry: Mapping[str, Any]) -> dict[str, Any]:
    """Convert a layer entry to this package's format, dropping annotation-only keywords."""
    properties = entry.get("properties", {}) | entry.get("additional_properties", {})
    required = entry.get("required", ())
    return {
        target: entry[source]
        for source, target in _LAYER_SETTINGS.items()
        if source in entry
    } | {
        "columns": {
            name: _translate_column(schema, name in required)
            for name, schema in properties.items()
        },
        "rules": [
            {
                "name": rule["rule"],
                "holds": rule["rule"],
                "action": rule.get("action", "alert"),
            }
            for rule in entry.get("quality_rules", ())
        ],
    }


def _translate_column(
    schema: Mapping[str, Any], listed_as_required: bool
) -> dict[str, Any]:
    declared_type = schema.get("type", "string")
    json_types = [declared_type] if isinstance(declared_type, str) else declared_type
    json_type = " or ".join(name for name in json_types if name != "null")
    nullable = schema.get("nullable", "null" in json_types or not listed_as_required)
    constraints = {
        _RENAMED_CONSTRAINTS.get(key, key): schema[key]
        for key in schema
        if key not in _ANNOTATIONS
    }
    return constraints | {
        "type": _FORMATS.get(schema.get("format")) or _TYPES.get(json_type, json_type),
        "required": listed_as_required or not nullable,
        "nullable": nullable,
    }
