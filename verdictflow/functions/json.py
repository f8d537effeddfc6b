"""Column expressions that read loosely typed JSON request bodies.

Clients send camelCase JSON whose fields may be absent, null, blank, of the
wrong JSON type or cut off.  A body is parsed once into a VARIANT with
``try_parse_json`` (which rejects anything that is not one standard JSON
text); :func:`with_fields` then pulls each wanted field out once, as a
VARIANT column plus a column holding its JSON type, so that ``2.9`` and
``"2.9"`` stay different and an explicit ``null`` differs from an absent key.
The coercion helpers below read those columns.  They are written as SQL
expression text and handed to Spark in one piece each, which keeps the
expression trees small; every step is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values that count as true when a field is coerced to a boolean.
TRUE_WORDS = ("1", "true", "yes", "on")

# Leading or trailing white space, including Unicode spaces and the ASCII
# separators that Python's str.strip() also removes.
_EDGE_SPACE = r"^[\\s\\p{Z}\\x1c-\\x1f\\x85]+|[\\s\\p{Z}\\x1c-\\x1f\\x85]+$"
# Optionally signed ASCII integer with optional surrounding white space.
_INT_TEXT = r"^\\s*[+-]?[0-9]+\\s*$"
# Optionally signed decimal number, or NaN in any case.
_FLOAT_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[nN][aA][nN]$"

OBJ = "__obj"


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null when it is not one JSON text."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def is_object(v: Column) -> Column:
    """True when a parsed VARIANT value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def with_fields(df: DataFrame, body: str, fields: Sequence[str]) -> DataFrame:
    """Parse ``body`` and add, per field, its VARIANT value and JSON type.

    Adds ``__obj`` (the body is a JSON object) and, for each field ``f``,
    ``__v_f`` (SQL NULL when the key is absent) and ``__t_f`` (STRING,
    BIGINT, DECIMAL(2,1), BOOLEAN, VOID, OBJECT<...>, ARRAY<...>).
    """
    parsed = df.selectExpr("*", f"try_parse_json(`{body}`) AS __body")
    found = ", ".join([
        f"'{OBJ}', coalesce(startswith(schema_of_variant(__body), 'OBJECT'), false)",
        *[f"'{_v(f)}', variant_get(__body, '{_path(f)}', 'variant')" for f in fields],
    ])
    # Filters on the fields can't pass a generator; below it they would parse the body again for each mention of a field.
    parsed = parsed.selectExpr("*", f"inline(array(named_struct({found})))").drop("__body")
    return parsed.selectExpr("*", *[f"schema_of_variant(`{_v(f)}`) AS `{_t(f)}`" for f in fields])


def _v(name: str) -> str:
    return "__v_" + name


def _t(name: str) -> str:
    return "__t_" + name


def _q(name: str) -> tuple[str, str]:
    return f"`{_v(name)}`", f"`{_t(name)}`"


def _numeric(t: str) -> str:
    return f"({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR startswith({t}, 'DECIMAL'))"


def _falsy_sql(name: str) -> str:
    v, t = _q(name)
    return (
        f"({v} IS NULL OR {t} = 'VOID'"
        f" OR ({t} = 'STRING' AND try_variant_get({v}, '$', 'string') = '')"
        f" OR ({_numeric(t)} AND try_variant_get({v}, '$', 'double') = 0)"
        f" OR ({t} = 'BOOLEAN' AND NOT try_variant_get({v}, '$', 'boolean')))"
    )


def _text_sql(name: str) -> str:
    v, t = _q(name)
    return (
        f"CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS STRING)"
        f" WHEN {t} = 'STRING' THEN try_variant_get({v}, '$', 'string')"
        f" ELSE to_json({v}) END"
    )


def has_key(name: str) -> Column:
    """True when the key is present, even with an explicit null."""
    return F.expr(f"`{_v(name)}` IS NOT NULL")


def is_falsy(name: str) -> Column:
    """Absent, null, "", 0 or false (Python falsiness of a scalar)."""
    return F.expr(_falsy_sql(name))


def is_missing(name: str) -> Column:
    """Missing means absent, null, "", 0, false, [] or {}; blank text is present."""
    v, t = _q(name)
    empty = f"coalesce((startswith({t}, 'ARRAY') OR startswith({t}, 'OBJECT')) AND to_json({v}) IN ('[]', '{{}}'), false)"
    return F.expr(f"({_falsy_sql(name)} OR {empty})")


def text(name: str) -> Column:
    """A field as text: strings unchanged, other JSON values as JSON text.

    Absent keys and explicit nulls give NULL.
    """
    return F.expr(_text_sql(name))


def string_only(name: str) -> Column:
    """A field when it is a JSON string, else NULL."""
    v, t = _q(name)
    return F.expr(f"CASE WHEN {t} = 'STRING' THEN try_variant_get({v}, '$', 'string') END")


def text_or_default(name: str, default: str) -> Column:
    """Text of a field; the default when the key is absent; null stays null."""
    v, _ = _q(name)
    return F.expr(f"CASE WHEN {v} IS NULL THEN {_sql_str(default)} ELSE {_text_sql(name)} END")


def coerce_int(name: str, default: int | str) -> Column:
    """Integer coercion of a field.

    JSON integers as they are, other numbers truncated toward zero, true 1,
    false 0, text holding an optionally signed ASCII integer (white space
    around it allowed) that integer, anything else the default (an integer or
    a SQL expression).
    """
    v, t = _q(name)
    s = f"try_variant_get({v}, '$', 'string')"
    return F.expr(
        "coalesce(CASE"
        f" WHEN {t} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS INT)"
        f" WHEN {_numeric(t)} THEN try_variant_get({v}, '$', 'int')"
        f" WHEN {t} = 'STRING' AND {s} RLIKE '{_INT_TEXT}'"
        f" THEN try_cast(regexp_replace({s}, '^\\\\s+|\\\\s+$', '') AS INT) END,"
        f" CAST({default} AS INT))"
    )


def coerce_float(name: str, default: float) -> Column:
    """Number coercion of a field.

    JSON numbers as they are, true 1, false 0, text holding a decimal number or
    NaN (white space around it allowed) that number, anything else the default.
    """
    v, t = _q(name)
    s = f"regexp_replace(try_variant_get({v}, '$', 'string'), '{_EDGE_SPACE}', '')"
    return F.expr(
        "coalesce(CASE"
        f" WHEN {t} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS DOUBLE)"
        f" WHEN {_numeric(t)} THEN try_variant_get({v}, '$', 'double')"
        f" WHEN {t} = 'STRING' AND {s} RLIKE '{_FLOAT_TEXT}' THEN try_cast({s} AS DOUBLE) END,"
        f" CAST({default} AS DOUBLE))"
    )


def coerce_bool(name: str) -> Column:
    """Boolean coercion of a field.

    JSON booleans as they are; text true iff, trimmed and lower-cased, it is
    one of TRUE_WORDS; numbers true iff non-zero; arrays and objects true iff
    non-empty; absent or null false.
    """
    v, t = _q(name)
    words = ", ".join(_sql_str(w) for w in TRUE_WORDS)
    return F.expr(
        "coalesce(CASE"
        f" WHEN {v} IS NULL OR {t} = 'VOID' THEN false"
        f" WHEN {t} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean')"
        f" WHEN {t} = 'STRING' THEN lower(regexp_replace(try_variant_get({v}, '$', 'string'), '{_EDGE_SPACE}', '')) IN ({words})"
        f" WHEN {_numeric(t)} THEN try_variant_get({v}, '$', 'double') != 0"
        f" WHEN startswith({t}, 'ARRAY') OR startswith({t}, 'OBJECT') THEN to_json({v}) NOT IN ('[]', '{{}}')"
        " ELSE false END, false)"
    )


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name + "']"
