"""Strict casting of raw strings to their schema types.

Spark's casts trim, round and accept partial dates, so each string is validated against its type's format first.
The expressions are SQL strings because they are generated for every column of every table.
"""

from collections.abc import Callable, Iterable

from tillbook.schema import Field, FieldKind

_FORMAT_PATTERNS = {
    FieldKind.DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    FieldKind.INTEGER: "-?[0-9]{1,18}",
    FieldKind.MONEY: "-?[0-9]{1,16}(?:[.][0-9]{1,2})?",
    FieldKind.FLAG: "true|false",
}


def converted(field: Field) -> str:
    """Return SQL that casts a string column to its declared type, yielding null for missing or invalid values."""
    if field.kind is FieldKind.TEXT:
        return f"if({field.name} = '', NULL, {field.name})"
    matches_format = rf"{field.name} RLIKE r'\A(?:{_FORMAT_PATTERNS[field.kind]})\z'"
    return f"if({matches_format}, try_cast({field.name} AS {field.kind.value}), NULL)"


def is_missing(field: Field) -> str:
    """Return a SQL predicate for null or empty values. Whitespace-only strings count as present."""
    return f"({field.name} IS NULL OR {field.name} = '')"


def is_present(field: Field) -> str:
    """Return a SQL predicate for values that are neither null nor empty."""
    return f"(NOT {is_missing(field)})"


def is_unusable(field: Field) -> str:
    """Return a SQL predicate for values that convert to null because they are missing or invalid."""
    return f"({converted(field)} IS NULL)"


def is_invalid(field: Field) -> str:
    """Return a SQL predicate for values that are present but fail type conversion."""
    return f"({is_present(field)} AND {is_unusable(field)})"


def join_matching_field_names(
    fields: Iterable[Field], predicate: Callable[[Field], str]
) -> str:
    """Return SQL for the comma-separated names of fields matching `predicate`, or an empty string if none match."""
    name_exprs = ", ".join(
        f"if({predicate(field)}, '{field.name}', NULL)" for field in fields
    )
    return f"concat_ws(',', {name_exprs})"
