"""Strict parsing and lightweight editing of JSON payloads, executed entirely in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITESPACE = " \t\n\r"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+"'
_TS_NAME = r'"(?:t|\\u0074)(?:s|\\u0073)"\s*+:\s*+'
_TS_MEMBER = rf"[{{,]\s*+{_TS_NAME}"
# Matches a scalar ts that precedes any nested value and must therefore be a top-level field.
_LEADING_TS = rf'\A(\s*\{{(?:(?!{_TS_NAME})"{_STRING_BODY}|[^"{{\[]++)*+{_TS_NAME})(?:"{_STRING_BODY}|[\w.+-]++)'
# Captures the text before the next number that the parser would reformat, then the number itself.
_UP_TO_FRACTION = (
    rf'\G((?:"{_STRING_BODY}|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)


def parse_payloads(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the ``payload`` column once and add the extracted fields as columns.

    ``fields`` maps JSON keys to output string columns. Also adds ``is_object`` (whether the
    entire payload is exactly one JSON object) and ``ts`` (null unless an unquoted 64-bit integer).
    Numeric literals are preserved verbatim. Duplicate keys resolve to the last value.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array between two sentinels derived from its hash. Both sentinels are in their
    expected positions only if the payload contains exactly one complete value.
    """
    sentinel = xxhash64("payload").cast("string")
    json_text = _preserve_number_literals(col("payload"))
    wrapped_json = concat(
        lit('{"_items":[{"_mark":'),
        sentinel,
        lit("},"),
        json_text,
        lit(',{"_mark":'),
        sentinel,
        lit("}]}"),
    )
    fields_ddl = "".join(f"`{name}`: STRING, " for name in fields)
    parsed = from_json(
        wrapped_json,
        f"_items ARRAY<STRUCT<{fields_ddl}ts: STRING, _mark: STRING>>, _broken STRING",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_broken"},
    )
    sentinels_match = col("_items._mark") == array(
        sentinel, get("_items", 1)["_mark"], sentinel
    )
    # A generator prevents the optimizer from repeating the parse in every downstream filter.
    parsed_df = df.select("*", inline(array(parsed))).withColumn(
        "_object", when(isnull("_broken") & sentinels_match, get("_items", 1))
    )
    return parsed_df.selectExpr(
        *df.columns,
        *(f"_object.`{name}` AS {column}" for name, column in fields.items()),
        "_object IS NOT NULL AS is_object",
        "try_cast(_object.ts AS BIGINT) AS ts",
    )


def _preserve_number_literals(payload: Column) -> Column:
    """Quote numbers the parser would reformat, and prefix a quoted ``ts`` with a letter so it casts to null."""
    tagged_json = regexp_replace(payload, f'{_TS_MEMBER}"', "$0s")
    quoted_json = regexp_replace(tagged_json, _UP_TO_FRACTION, '$1"$2"')
    return when(
        payload.rlike(rf'"\s*+:\s*+(?:-0|-?[0-9]++[.eE])|{_TS_NAME}"'), quoted_json
    ).otherwise(payload)


def with_ts(payload: Column, ts: Column) -> Column:
    """Set the top-level ``ts`` of a serialized JSON object to a number, preserving all other text."""
    ts_text = ts.cast("string")
    ts_key_count = regexp_count(payload, lit(_TS_MEMBER))
    updated_payload = regexp_replace(
        payload, lit(_LEADING_TS), concat(lit("$1"), ts_text)
    )
    return (
        when(ts_key_count == 0, _append_ts(payload, ts_text))
        .when((ts_key_count == 1) & payload.rlike(_LEADING_TS), updated_payload)
        .otherwise(concat(lit('{"ts":'), ts_text, _members_except_ts(payload)))
    )


def _members_except_ts(payload: Column) -> Column:
    """Return an object's members other than ``ts``, each prefixed with a comma, followed by the closing brace.

    Nesting depth is tracked so that only top-level ``ts`` members are removed.
    """
    token_pattern = rf'{_TS_MEMBER}|[{{}}\[\],]|(?:"{_STRING_BODY}|[^"{{}}\[\],]++)++'
    tokens = regexp_extract_all(
        btrim(payload, lit(JSON_WHITESPACE)), lit(token_pattern), 0
    )

    def make_state(depth: Column, skipping: Column, output: Column) -> Column:
        return struct(
            depth.alias("depth"), skipping.alias("skipping"), output.alias("kept")
        )

    def consume_token(state: Column, token: Column) -> Column:
        first_char = left(token, lit(1))
        depth = state["depth"]
        is_member_boundary = (depth == 0) | ((depth == 1) & first_char.isin(",", "}"))
        skipping = when(is_member_boundary, token != first_char).otherwise(
            state["skipping"]
        )
        output = concat(
            state["kept"], when(skipping, "").when(depth == 0, ",").otherwise(token)
        )
        return make_state(
            depth
            + first_char.isin("{", "[").cast("int")
            - first_char.isin("}", "]").cast("int"),
            skipping,
            output,
        )

    return aggregate(tokens, make_state(lit(0), lit(False), lit("")), consume_token)[
        "kept"
    ]


def _append_ts(payload: Column, ts_text: Column) -> Column:
    trimmed = btrim(payload, lit(JSON_WHITESPACE))
    separator = when(trimmed.rlike(r"\A\{\s*\}"), "").otherwise(",")
    return concat(
        left(trimmed, length(trimmed) - 1), separator, lit('"ts":'), ts_text, lit("}")
    )


def infer_field_types(df: DataFrame) -> DataFrame:
    """Replace the JSON object column ``payload`` with ``kinds``, a map of its top-level keys to JSON types."""
    # "1" and 1 are identical once parsed as strings, so prefix every string with a letter to distinguish them.
    tagged_json = regexp_replace("payload", f'"({_STRING_BODY})', '"s$1')
    entries = transform(
        map_entries(from_json(tagged_json, "MAP<STRING, STRING>")),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("name"), _infer_json_type(entry["value"])
        ),
    )
    other_columns = [name for name in df.columns if name != "payload"]
    entries_df = df.select(*other_columns, explode(array(entries)).alias("entries"))
    return entries_df.select(
        *other_columns, last_wins_map(col("entries"), "name").alias("kinds")
    )


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = substring(tagged_value, 1, 1)
    return (
        when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def last_wins_map(entries: Column, key_field: str) -> Column:
    """Build a map from an array of (key, value) structs, keeping the last value for duplicate keys."""
    keys, size = entries[key_field], F.size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size), entry[key_field]),
    )
    return map_from_entries(
        when(F.size(array_distinct(keys)) == size, entries).otherwise(deduplicated)
    )
