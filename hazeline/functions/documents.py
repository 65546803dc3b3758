"""Strict JSON parsing.

Spark's parser is lenient: it ignores content after the first value, continues after errors and coerces between
types. Here a document must be exactly one well-formed object, and numbers are declared as ``variant`` so that ``8.4``
and ``"8.4"`` can be distinguished.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# Only for schemas without variants: variants are built recursively and rely on the default nesting depth limit.
_UNLIMITED_JSON_OPTIONS = _STRICT_JSON_OPTIONS | dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)


def parse_json_object(
    text: Column, fields_ddl: str, options: Mapping[str, str] = _STRICT_JSON_OPTIONS
) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one well-formed object matching the schema.

    The text is wrapped in an array between two sentinel objects that contain its hash. The sentinels are parsed as
    the first and last of three elements only if the text is a single complete value.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _seal string>>, _corrupt string",
        options,
    )

    def is_well_formed(result: Column) -> Column:
        sentinels = result["items"]["_seal"]
        sentinels_match = (
            (F.size(sentinels) == 3)
            & (F.get(sentinels, 0) == digest)
            & (F.get(sentinels, 2) == digest)
        )
        return result["_corrupt"].isNull() & sentinels_match

    return F.get(F.get(F.filter(F.array(parsed), is_well_formed), 0)["items"], 1)


def parse_json_record(
    text: Column, string_fields: Sequence[str], numeric_fields: Sequence[str]
) -> Column:
    """Parse scalar fields like :func:`parse_json_object`. A numeric field is null unless it is a finite JSON number.

    Nearly all records have a single closing brace, at the end, and correctly typed numbers. These take a fast path
    without sentinels or variants, which halves the parsing cost. Rare records are well-formed but too deeply nested for
    a variant, or have an object with duplicate keys in a numeric field. These use a fallback that nulls only the
    invalid field.
    """

    def build_ddl(numeric_type: str) -> str:
        return ", ".join(
            [
                *(f"{name} string" for name in string_fields),
                *(f"{name} {numeric_type}" for name in numeric_fields),
            ]
        )

    def build_record(
        parsed: Column,
        is_valid: Callable[[Column], Column],
        number: Callable[[Column], Column],
    ) -> Column:
        def convert_fields(row: Column) -> Column:
            values = {name: row[name] for name in string_fields} | {
                name: number(row[name]) for name in numeric_fields
            }
            return F.when(
                is_valid(row),
                F.struct(*[value.alias(name) for name, value in values.items()]),
            )

        return F.get(F.transform(F.array(parsed), convert_fields), 0)

    is_flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    flat_parsed = F.from_json(
        text, f"{build_ddl('double')}, _corrupt string", _STRICT_JSON_OPTIONS
    )
    fast_path = F.when(
        is_flat,
        build_record(flat_parsed, lambda row: row["_corrupt"].isNull(), in_range),
    )
    variant_path = build_record(
        parse_json_object(text, build_ddl("variant")), F.isnotnull, json_number
    )

    def build_fallback_record(parses: Column) -> Column:
        """Check each number against its key's last raw value: a lenient parse can keep an earlier duplicate's value."""
        lenient, raw = parses["read"], parses["spelled"]
        matches_last = {
            name: raw.isNull() | (raw[name].try_cast("double") == lenient[name])
            for name in numeric_fields
        }
        values = [
            F.when(matches_last[name], in_range(lenient[name])).alias(name)
            for name in numeric_fields
        ]
        return F.struct(*[lenient[name].alias(name) for name in string_fields], *values)

    lenient = F.from_json(text, build_ddl("double"), _UNLIMITED_JSON_OPTIONS).alias(
        "read"
    )
    parses = F.struct(
        lenient,
        parse_json_object(text, build_ddl("string"), _UNLIMITED_JSON_OPTIONS).alias(
            "spelled"
        ),
    )
    is_object = parse_json_object(
        text, "_unused string", _UNLIMITED_JSON_OPTIONS
    ).isNotNull()
    return F.coalesce(
        fast_path,
        variant_path,
        F.when(
            is_object, F.get(F.transform(F.array(parses), build_fallback_record), 0)
        ),
    )


def parse_json_elements(texts: Column, fields_ddl: str) -> Column:
    """Parse each array element separately so that a malformed element does not affect the others."""
    return F.transform(
        texts,
        lambda text: F.from_json(text, f"struct<{fields_ddl}>", _STRICT_JSON_OPTIONS),
    )


def in_range(number: Column) -> Column:
    """Return a number parsed as a double, or null if it overflowed."""
    return F.when(F.abs(number) < math.inf, number)


def json_number(leaf: Column) -> Column:
    """Return a finite JSON number as a double, else null. Strings and infinities serialize quoted and fail the cast."""
    return F.to_json(leaf).try_cast("double")


def json_integer(leaf: Column) -> Column:
    """Return a JSON number with no fraction or exponent as a bigint, else null."""
    return F.when(
        F.schema_of_variant(leaf) == "BIGINT", F.to_json(leaf).try_cast("bigint")
    )


def has_json_value(leaf: Column) -> Column:
    """Check whether the key is present with a value other than JSON null."""
    return leaf.isNotNull() & ~F.is_variant_null(leaf)
