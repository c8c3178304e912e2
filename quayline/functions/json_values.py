"""Strict, type-aware JSON parsing.

``from_json`` accepts a number for a string field and rejects a quoted number for a double field.
Device payloads need the opposite, so every value is parsed as a string and cast afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the first character of a number, object, array or boolean. Any other value must have been a JSON string.
_NON_STRING_START = r"^[-\d{\[tf]"

# Spark's cast also accepts Java's hexadecimal and suffixed literals, and would parse "40F" as 40.
_JAVA_ONLY_NUMBER = r"[xX]|[\d.][dDfF]"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "had_error",
}


def with_parsed_json(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``fields`` from ``json_col`` into the struct ``output_col``; null unless the input is one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text is wrapped
    in an array with its hash as a sentinel, which is the second element only if the text is a single value. Spark
    also continues after both type and syntax errors within a field, so a stricter parser distinguishes the two.
    """
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        json_col,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = f"pair array<struct<{fields}, _seal bigint>>, had_error string"
    is_single_value = F.expr("get(_parsed.pair, 1)._seal") == sentinel
    is_well_formed = F.isnull("_parsed.had_error") | F.isnotnull(
        F.try_parse_json(json_col)
    )
    return (
        df.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            output_col,
            F.when(is_single_value & is_well_formed, F.get("_parsed.pair", 0)),
        )
        .drop("_parsed")
    )


def get_json_string(json_col: str, path: str) -> Column:
    """Return the JSON string at ``path`` in ``json_col``, or null. Parses the whole document to extract one value."""
    value = F.try_variant_get(F.try_parse_json(json_col), f"$.{path}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def to_string(value: str, json_col: str, path: str) -> Column:
    """Return ``value`` if it was a JSON string. Only ambiguous values are rechecked with :func:`get_json_string`."""
    parsed = F.expr(value)
    return F.when(
        parsed.rlike(_NON_STRING_START), get_json_string(json_col, path)
    ).otherwise(parsed)


def to_number(value: str) -> Column:
    """Cast a parsed ``value``, quoted or not, to double. Return null if it is not numeric."""
    parsed = F.expr(value)
    return F.when(~parsed.rlike(_JAVA_ONLY_NUMBER), parsed.try_cast("double"))
