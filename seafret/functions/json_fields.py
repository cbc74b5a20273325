"""Strict parsing of numeric JSON fields using native Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
    zip_with,
)

from seafret.functions.cells import to_number
from seafret.functions.expressions import let
from seafret.functions.numbers import finite_or_null

# Single-character codes for a field's parse state.
MISSING, NUMBER, COERCED, UNUSABLE = "mncx"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_numeric_fields(text: Column, names: Sequence[str], tag: str) -> Column:
    """Parse the named fields from ``text``; return null unless it is exactly one valid JSON object.

    Returns a struct of ``numbers``, their ``states`` (one character per field), and the ``tag``
    field as a string. Booleans and decimal strings are coerced; duplicate keys use the last value.
    Most objects are fully numeric and need one typed parse. The rest fall back to per-field parsing.
    """
    return coalesce(
        _parse_all_numeric(text, names, tag), _parse_per_field(text, names, tag)
    )


def _parse_all_numeric(text: Column, names: Sequence[str], tag: str) -> Column:
    def build_result(fields: Column) -> Column:
        numbers = array(*map(fields.getField, names))
        all_finite = forall(numbers, lambda number: finite_or_null(number).isNotNull())
        return when(
            all_finite,
            _build_result_struct(numbers, lit(NUMBER * len(names)), fields[tag]),
        )

    return let(
        _parse_single_object(text, dict.fromkeys(names, "double") | {tag: "string"}),
        build_result,
    )


def _parse_per_field(text: Column, names: Sequence[str], tag: str) -> Column:
    """Parse fields as strings to get their values and as variants to get their JSON types."""

    def parse_fields_as(data_type: str) -> Column:
        parsed = from_json(
            text,
            ", ".join(f"{name} {data_type}" for name in names),
            _STRICT_JSON_OPTIONS,
        )
        return let(parsed, lambda fields: array(*map(fields.getField, names)))

    def coerce_field(raw_value: Column, variant: Column) -> Column:
        data_type = schema_of_variant(variant)
        bool_as_double = when(
            data_type == "BOOLEAN", raw_value.try_cast("boolean").cast("double")
        )
        number = coalesce(to_number(raw_value), bool_as_double)
        # A missing field is SQL null in both parses, whereas a JSON null is a non-null variant.
        state = (
            when(raw_value.isNull() & variant.isNull(), MISSING)
            .when(number.isNull(), UNUSABLE)
            .when(data_type.isin("STRING", "BOOLEAN"), COERCED)
            .otherwise(NUMBER)
        )
        return struct(number.alias("number"), state.alias("state"))

    def build_result(fields: Column) -> Column:
        tag_text = from_json(text, f"{tag} string", _STRICT_JSON_OPTIONS)[tag]
        return _build_result_struct(
            fields["number"], array_join(fields["state"], ""), tag_text
        )

    coerced_fields = zip_with(
        parse_fields_as("string"), parse_fields_as("variant"), coerce_field
    )
    return when(
        _parse_single_object(text, {}).isNotNull(), let(coerced_fields, build_result)
    )


def _parse_single_object(text: Column, types: dict[str, str]) -> Column:
    """Parse ``text`` as a struct; return null unless it is a single JSON object matching ``types``.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array followed by a sentinel, and accepted only if the sentinel is parsed next.
    """
    marker = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"marker":"'), marker, lit('"}]}'))
    fields = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in (types | {"marker": "string"}).items()
    )

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["mismatch"].isNull() & (get(items, 1)["marker"] == marker)
        return when(is_valid, items[0])

    schema = f"items array<struct<{fields}>>, mismatch string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_object)


def _build_result_struct(numbers: Column, states: Column, tag: Column) -> Column:
    return struct(numbers.alias("numbers"), states.alias("states"), tag.alias("tag"))
