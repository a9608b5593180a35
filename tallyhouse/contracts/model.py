"""Data model, parsing and serialisation for contract documents.

A document is JSON with one entry per layer under ``layers``. The keys of a layer, a column and a rule
are the fields of :class:`LayerContract`, :class:`ColumnContract` and :class:`QualityRule`. A layer may
also name a parent under ``extends``: it then inherits that layer's columns, key, actions and rules, and
its own entries extend or override them per constraint.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from decimal import Decimal
from importlib.resources import files
from typing import Any

from tallyhouse.contracts.json_schema import translate_layer, uses_json_schema
from tallyhouse.functions.conversion import TYPE_PATTERNS, type_family

FAIL_LOAD = "fail_load"
REJECT_ROW = "reject_row"
ALERT = "alert"
ACTIONS = (FAIL_LOAD, REJECT_ROW, ALERT)

# Rows that fail one of these checks cannot be stored. All other checks alert by default.
STRUCTURAL_CHECKS = ("not_null", "type", "primary_key")


class ContractError(ValueError):
    """Raised when a contract document is malformed or a table is missing a required column."""


def _validate_action(action: str) -> None:
    if action not in ACTIONS:
        raise ContractError(
            f"unknown action {action!r}; expected one of {', '.join(ACTIONS)}"
        )


@dataclass(frozen=True)
class ColumnContract:
    """Column constraints. ``type`` is a Spark SQL type, bounds are inclusive and ``pattern`` is a Java regex."""

    type: str
    required: bool = True
    nullable: bool = False
    minimum: Any = None
    maximum: Any = None
    multiple_of: Decimal | int | None = None
    min_length: int | None = None
    max_length: int | None = None
    enum: Sequence[Any] | None = None
    pattern: str | None = None

    def __post_init__(self) -> None:
        if type_family(self.type) not in ("string", *TYPE_PATTERNS):
            raise ContractError(f"unsupported column type {self.type!r}")


@dataclass(frozen=True)
class QualityRule:
    """A Spark SQL predicate that every row should satisfy. Results are reported under ``column``."""

    name: str
    holds: str
    column: str | None = None
    action: str = ALERT

    def __post_init__(self) -> None:
        _validate_action(self.action)


@dataclass(frozen=True)
class LayerContract:
    """The data contract for one table. ``actions`` overrides the default action per check type."""

    name: str
    columns: Mapping[str, ColumnContract]
    key: Sequence[str] = ()
    rules: Sequence[QualityRule] = ()
    actions: Mapping[str, str] = field(default_factory=dict)
    upstream: str | None = None
    freshness_minutes: int | None = None
    purpose: str | None = None

    def __post_init__(self) -> None:
        for action in self.actions.values():
            _validate_action(action)
        for name in self.key:
            if name not in self.columns or not self.columns[name].required:
                raise ContractError(
                    f"the key of {self.name} needs {name!r} as a required column"
                )

    @property
    def types(self) -> dict[str, str]:
        """The type of each column, in table order."""
        return {name: column.type for name, column in self.columns.items()}

    def action_of(self, check_name: str) -> str:
        """Return the action to take when a column check or the primary key check fails."""
        return self.actions.get(
            check_name, FAIL_LOAD if check_name in STRUCTURAL_CHECKS else ALERT
        )


@dataclass(frozen=True)
class ContractTerms:
    """Document-level contract metadata. ``guarantees`` lists the guarantees to consumers, keyed by topic."""

    name: str | None = None
    purpose: str | None = None
    version: str | None = None
    owner: str | None = None
    guarantees: Mapping[str, str] = field(default_factory=dict)


def parse_terms(text: str) -> ContractTerms:
    """Parse the document-level terms of a JSON contract."""
    document = json.loads(text)
    return ContractTerms(
        **{
            term.name: document[term.name]
            for term in fields(ContractTerms)
            if term.name in document
        }
    )


def parse_contract(text: str) -> dict[str, LayerContract]:
    """Parse a JSON contract document into layers keyed by name, with inheritance resolved."""
    entries = json.loads(text, parse_float=Decimal).get("layers")
    if not entries:
        raise ContractError("the document has no layers")
    entries = {
        name: translate_layer(entry) if uses_json_schema(entry) else entry
        for name, entry in entries.items()
    }
    return {
        name: _build_layer(name, _resolve_inheritance(entries, name))
        for name in entries
    }


def read_packaged_document(name: str) -> str:
    """Read a contract document bundled with this package: ``sales`` or ``partners``."""
    return files(__package__).joinpath(f"{name}.json").read_text(encoding="utf-8")


def load_packaged_contract(name: str) -> dict[str, LayerContract]:
    """Load the layers of a contract document bundled with this package."""
    return parse_contract(read_packaged_document(name))


def format_contract(
    *layers: LayerContract, terms: ContractTerms = ContractTerms()
) -> str:
    """Serialise the terms and layers to JSON that :func:`parse_terms` and :func:`parse_contract` can read."""

    def drop_empty_fields(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        return {name: value for name, value in pairs if value not in (None, (), [], {})}

    entries = [asdict(layer, dict_factory=drop_empty_fields) for layer in layers]
    document = asdict(terms, dict_factory=drop_empty_fields) | {
        "layers": {entry.pop("name"): entry for entry in entries}
    }
    return json.dumps(document, indent=2, ensure_ascii=False, default=float)


def _resolve_inheritance(
    entries: Mapping[str, dict], name: str, descendants: tuple[str, ...] = ()
) -> dict:
    if name in descendants:
        raise ContractError(
            f"layers extend each other in a circle: {' -> '.join((*descendants, name))}"
        )
    if name not in entries:
        raise ContractError(
            f"{descendants[-1]} extends {name!r}, which the document does not define"
        )
    entry = {"columns": {}, "rules": [], "actions": {}, "key": [], **entries[name]}
    if "extends" not in entry:
        return entry
    base = _resolve_inheritance(entries, entry.pop("extends"), (*descendants, name))
    column_overrides = {
        column: base["columns"].get(column, {}) | constraints
        for column, constraints in entry["columns"].items()
    }
    return entry | {
        "columns": base["columns"] | column_overrides,
        "rules": base["rules"] + entry["rules"],
        "actions": base["actions"] | entry["actions"],
        "key": entry["key"] or base["key"],
    }


def _build_layer(name: str, entry: dict) -> LayerContract:
    try:
        columns = {
            column: ColumnContract(**constraints)
            for column, constraints in entry["columns"].items()
        }
        rules = tuple(QualityRule(**rule) for rule in entry["rules"])
        return LayerContract(
            name,
            **entry | {"columns": columns, "rules": rules, "key": tuple(entry["key"])},
        )
    except TypeError as error:
        raise ContractError(f"layer {name} is malformed: {error}") from error
