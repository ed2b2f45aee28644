"""Decoding JSON message bodies into typed columns.

Bodies are parsed twice by Spark's JSON reader, both JVM-side:

* once with every member as text, which never fails on a member's type, so
  its corrupt-record column flags exactly the bodies that are not one JSON
  object (truncated text, arrays, scalars); for a non-string member it yields
  the member's JSON text, and for the bare token ``NaN`` the quoted ``"NaN"``;
* once with ``amount`` as a double, which widens integers and reads the bare
  tokens ``NaN`` and ``Infinity``; a quoted number yields null.

A body must be one object and nothing else, which the reader itself does not
check, so text after the object is looked for besides.

Combining both tells a bare ``NaN`` (kept) from a quoted ``"NaN"`` (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_body"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_SPECIAL_NUMBER_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"', '"+NaN"', '"-NaN"')


def body_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _text_schema(members: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField(m, T.StringType()) for m in members]
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def is_single_object(text: Column) -> Column:
    """Whether nothing follows the JSON object that ``text`` begins with.

    Without its strings a flat object has one pair of braces.  Nested ones
    are read as the only element of an array that another member follows.
    """
    bare = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    framed = F.from_json(F.concat(F.lit('{"o":['), text, F.lit('],"end":1}')), "o array<map<string,string>>, end int",
                         {"allowSingleQuotes": "false"})
    alone = (F.size(framed["o"]) == 1) & (framed["end"] == 1)
    return F.when(bare.rlike(r"^\s*\{[^{}]*\}\s*\z"), True).otherwise(F.coalesce(alone, F.lit(False)))


def parsed_bodies(text: Column, members: tuple[str, ...], numeric: tuple[str, ...] = ("amount",)
                  ) -> Column:
    """Generator column parsing each body once: ``_text``, ``_num`` and ``_single``.

    Used with ``select(..., parsed_bodies(...))``: the single-row ``inline``
    makes Spark plan the parse as a ``Generate``.  Filters on decoded fields
    (such as "accepted records only") then stay above the parse instead of
    being pushed below it with the parse copied into every predicate.
    """
    opts = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    as_text = F.from_json(text, _text_schema(members), opts)
    num_schema = T.StructType([T.StructField(m, T.DoubleType()) for m in numeric])
    as_num = F.from_json(text, num_schema, opts)
    return F.inline(F.array(F.struct(as_text.alias("_text"), as_num.alias("_num"),
                                 is_single_object(text).alias("_single"))))


def decoded_members(members: tuple[str, ...], numeric: tuple[str, ...] = ("amount",), quoted_numbers: bool = False
                    ) -> tuple[Column, dict[str, Column]]:
    """``(malformed, {member: column})`` over the columns of :func:`parsed_bodies`.

    Members are matched by exact name.  Text members keep a JSON string's
    content unchanged and give any other JSON value as its JSON text.
    Numeric members give a JSON number as a double (bare ``NaN`` and
    ``Infinity`` included) and null for strings, booleans and containers;
    with ``quoted_numbers``, a string that is a JSON number counts as that number.
    Every member is null when the body is malformed.
    """
    as_text, as_num = F.col("_text"), F.col("_num")
    malformed = as_text.isNull() | as_text[CORRUPT].isNotNull() | ~F.col("_single")
    out: dict[str, Column] = {}
    for m in members:
        if m in numeric:
            raw, num = as_text[m], as_num[m]
            if quoted_numbers:
                # Only a string leaves the number null and has a number's text.
                num = F.coalesce(num, F.when(raw.rlike(JSON_NUMBER), raw.try_cast("double")))
            special = F.isnan(num) | (F.abs(num) == F.lit(float("inf")))
            out[m] = (F.when(malformed, F.lit(None).cast("double"))
                      .when(special, F.when(raw.isin(*_SPECIAL_NUMBER_TOKENS), num))
                      .otherwise(num))
        else:
            out[m] = F.when(~malformed, as_text[m])
    return malformed, out
