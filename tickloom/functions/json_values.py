"""Strict JSON parsing and serialization that runs entirely in the JVM.

``from_json`` with primitive types is too permissive for market data: it coerces the number 5 to the
symbol "5", accepts a quoted "NaN" as a price and ignores trailing text after the object. Fields are
therefore parsed as variants, which preserve their JSON type, and cast afterwards.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Allowing NaN also makes the parser accept INF and Infinity, the only tokens with a capital I outside a string.
_UNQUOTED_INFINITY_PATTERN = r'(?s)^(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'


def with_json_object(
    df: DataFrame, name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``name`` using ``fields_ddl``; null unless it is exactly one JSON object.

    For duplicate keys, the last value is used. Variants only allow this through a session config, which is
    enabled as a side effect.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    # Wrap the text in two sentinel objects. They contain the text's own hash, so the input cannot forge them.
    text_hash = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"seal":'), text_hash.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    has_infinity = (text.contains("INF") | text.contains("Infinity")) & text.rlike(
        _UNQUOTED_INFINITY_PATTERN
    )
    schema = f"items array<struct<{fields_ddl}, seal string>>, unparsed string"
    parsed = with_column_evaluated_once(
        df,
        name,
        F.from_json(F.when(~has_infinity, wrapped), schema, _STRICT_JSON_OPTIONS),
    )
    items = F.col(name)["items"]
    is_valid = F.col(name)["unparsed"].isNull() & (F.size(items) == 3)
    for index in (0, 2):
        is_valid &= F.get(items, index)["seal"] == text_hash.cast("string")
    return parsed.withColumn(name, F.when(is_valid, F.get(items, 1)))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how it is used downstream.

    Spark inlines a regular column's expression into filters on that column, but never inlines a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def is_present(value: Column) -> Column:
    """Check that a field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value of a 64-bit integer literal, or null for anything else, including ``10.0``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return a JSON number or unquoted NaN as a double, or null for anything else."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def string_literal(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string."""
    return F.to_json(text.cast("variant"))


def number_literal(number: Column) -> Column:
    """Serialize a number or numeric string so that it round-trips through ``as_number``.

    Infinity is written as a literal that overflows a double.
    """
    return F.replace(number.cast("string"), F.lit("Infinity"), F.lit("1e999"))


def object_literal(literals: Mapping[str, Column]) -> Column:
    """Build a JSON object from serialized field values. Null columns are written as JSON null."""
    fields = [
        F.concat(F.lit(f'"{name}":'), F.coalesce(literal.cast("string"), F.lit("null")))
        for name, literal in literals.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
