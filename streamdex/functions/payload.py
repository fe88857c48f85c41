"""Decoding and encoding of security payloads.

A payload is the JSON text of one security record. Producers are lax, so the
decoder accepts single-quoted strings and unquoted field names, lets the last of
a repeated name win, and reads numbers given as JSON numbers or numeric strings.
Anything it cannot use gets a status instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamdex.schemas import SECURITY_FIELDS

# Decode statuses, in the order in which they are tested: the first that
# applies is the one reported.
DECODE_STATUSES = (
    "empty_payload",
    "malformed_json",
    "bad_value",
    "missing_type",
    "missing_id",
    "ok",
)

# The parser stops after the first value of a text. A payload is therefore read
# as the first element of an array that a marker object closes: anything but
# one object in front of the marker breaks the array or changes its length. The
# marker holds the payload's hash, so that no payload can bring its own.
_END = "_end"

# Every field is read as text: a JSON string gives its value, any other JSON
# value gives its JSON text (a number 5 gives "5").
_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in SECURITY_FIELDS]
    + [T.StructField(_END, T.StringType())]
)
_RAW_ARRAY = T.ArrayType(_RAW_SCHEMA)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}

# The parser rewrites numbers with a fraction or exponent (5.10 as 5.1). Where a
# record field holds one, it is put into quotes first. The pattern walks over the
# payload string by string and word by word, so it never matches inside a string,
# and stops where the text is no JSON.
_NAME = f"(?:{'|'.join(SECURITY_FIELDS)})"
_FIELD = rf"""(?:{_NAME}|"{_NAME}"|'{_NAME}')\s*+:\s*+"""
_SKIPPED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[\w$]++|[^"'\w$])"""
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_FIELD = rf"(?s)\G((?:(?!{_FIELD}[-0-9]){_SKIPPED})*+{_FIELD})({_NUMBER})(?=\s*+[,}}])"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def utf8_text(col: Column | str) -> Column:
    """Binary column -> text, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def _blank(text: Column) -> Column:
    # Null, empty, or only Unicode white space.
    return text.isNull() | F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def _number(raw: Column) -> Column:
    return raw.try_cast(T.DecimalType(38, 18))


def _whole_number(raw: Column, number: Column) -> Column:
    """The text ``raw``, also given as ``number``, as an int if it is a whole number in int range; else null."""
    # The cast to a number rounds what lies beyond its scale, so such digits are looked up in the text.
    rounded = F.regexp_like(raw, F.lit(r"\.\d{18}\d*[1-9]|[eE]-\d{2}"))
    return F.when(number.between(_INT_MIN, _INT_MAX) & (number == F.floor(number)) & ~rounded, number.cast("int"))


def decode_security(payload: Column) -> Column:
    """Decode a payload text column into a struct (single-expression form).

    Fields of the result: ``status`` (one of :data:`DECODE_STATUSES`), ``id``,
    ``cusip``, ``isin``, ``security_type``, ``value`` (int) and ``currency``.
    Fields are null when absent or JSON null; all are null when the payload is
    blank or not exactly one JSON object; ``value`` is null unless it is a whole
    number within int range. Over whole tables prefer :func:`decode_columns`,
    which parses each payload once.
    """
    record = _record(_parsed(payload), _mark(payload), _object_shaped(payload))
    value = _whole_number(record["value"], _number(record["value"]))
    return _decoded_struct(record, value, _blank(payload))


def _object_shaped(text: Column) -> Column:
    # After JSON white space, the text starts with '{' and ends with '}'.
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")) & F.regexp_like(text, F.lit(r"\}[ \t\r\n]*$"))


def _mark(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _parsed(payload: Column) -> Column:
    """The payload's fields and the marker, as an array of two structs if the payload is one object."""
    kept = F.when(F.regexp_like(payload, F.lit(r":\s*+(?:-0|-?+[0-9]++[.eE])")), F.regexp_replace(payload, _NUMBER_FIELD, '$1"$2"')).otherwise(payload)
    return F.from_json(F.concat(F.lit("["), kept, F.lit(f',{{"{_END}":"'), _mark(payload), F.lit('"}]')), _RAW_ARRAY, JSON_OPTIONS)


def _record(elements: Column, mark: Column, shaped: Column) -> Column:
    """The parsed fields of a payload that is exactly one object; else null."""
    whole = (F.size(elements) == 2) & F.get(elements, F.lit(1))[_END].eqNullSafe(mark) & shaped
    return F.when(whole, F.get(elements, F.lit(0)))


def _decoded_struct(record: Column, value: Column, blank: Column) -> Column:
    status = (
        F.when(blank, "empty_payload")
        .when(record.isNull(), "malformed_json")
        .when(record["value"].isNotNull() & value.isNull(), "bad_value")
        .when(record["securityType"].isNull(), "missing_type")
        .when(record["id"].isNull(), "missing_id")
        .otherwise("ok")
    )
    return F.struct(
        status.alias("status"),
        record["id"].alias("id"),
        record["cusip"].alias("cusip"),
        record["isin"].alias("isin"),
        record["securityType"].alias("security_type"),
        value.alias("value"),
        record["currency"].alias("currency"),
    )


DECODED_FIELDS = ("status", "id", "cusip", "isin", "security_type", "value", "currency")


def decode_columns(df: DataFrame, payload: str) -> DataFrame:
    """Add the decoded status and record fields of text column ``payload``.

    The JSON parser runs once per row. It is projected on its own, and so is
    each later step that others use more than once: written out in one expression,
    they would be computed anew at every mention. The decoded fields leave through
    a generator (``inline`` of a one-element array): the optimizer pushes filters
    on generated columns no further down, so a later filter such as routing on
    ``security_type`` is evaluated on the decoded column instead of being rewritten
    into copies of the parser call.
    """
    src, record = F.col(payload), F.col("_dec_record")
    parsed = df.withColumns({
        "_dec_json": _parsed(src),
        "_dec_mark": _mark(src),
        "_dec_blank": _blank(src),
        "_dec_shaped": _object_shaped(src),
    })
    checked = parsed.withColumn("_dec_record", _record(F.col("_dec_json"), F.col("_dec_mark"), F.col("_dec_shaped")))
    numbered = checked.withColumn("_dec_number", _number(record["value"]))
    valued = numbered.withColumn("_dec_value", _whole_number(record["value"], F.col("_dec_number")))
    decoded = _decoded_struct(record, F.col("_dec_value"), F.col("_dec_blank"))
    return valued.select(*[F.col(c) for c in df.columns], F.inline(F.array(decoded)))


def payload_fields(payload: Column) -> Column:
    """Top-level field names of a payload that is one JSON object, each once."""
    as_map = F.from_json(payload, T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)
    return F.array_distinct(F.map_keys(as_map))


def encode_security(
    id: Column,
    cusip: Column,
    isin: Column,
    security_type: Column,
    value: Column,
    currency: Column,
) -> Column:
    """Compact JSON of a security record in field order, null fields left out."""
    return F.to_json(
        F.struct(
            id.cast("string").alias("id"),
            cusip.cast("string").alias("cusip"),
            isin.cast("string").alias("isin"),
            security_type.cast("string").alias("securityType"),
            value.cast("int").alias("value"),
            currency.cast("string").alias("currency"),
        ),
        {"ignoreNullFields": "true"},
    )
