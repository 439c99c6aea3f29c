"""Decoding of JSON payloads into typed Spark values.

No built-in Spark JSON function decodes exactly the JSON the decision job accepts: RFC 8259 plus
the literals ``NaN``, ``Infinity`` and ``-Infinity``, repeated keys with the last one winning, white
space around the value, and *nothing* after it (Spark's parsers ignore trailing text and reject
``NaN``).  This module therefore holds the one Arrow-batched Python step of the engine: each payload
is decoded once, classified, split into records and flattened into a typed field map.  Everything
downstream - joins, predicates, grouping - is built-in Spark work on these columns.

Decoded value of a field (``FIELD_TYPE``):

* ``kind`` - ``null``, ``boolean``, ``integer``, ``float``, ``string``, ``array`` or ``object``;
* ``txt``  - the text of a string, the decimal digits of an integer, ``true``/``false``;
* ``num``  - the number of an integer, float or boolean (1.0 / 0.0).
"""

from __future__ import annotations

import json
import math
import re
import sys
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("txt", T.StringType()),
    T.StructField("num", T.DoubleType()),
])
FIELDS_TYPE = T.MapType(T.StringType(), FIELD_TYPE)
RECORD_TYPE = T.StructType([
    T.StructField("record", T.StringType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("fields", FIELDS_TYPE),
])
PAYLOAD_TYPE = T.StructType([
    T.StructField("shape", T.StringType()),
    T.StructField("records", T.ArrayType(RECORD_TYPE)),
])
OBJECT_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("fields", FIELDS_TYPE),
])

# Message shapes, in the order reports list them.
SHAPES = ("blank", "malformed", "scalar", "object", "empty_array", "array")

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Ship this module's code inside the UDFs it creates, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text_of(raw) -> str | None:
    if raw is None:
        return None
    if isinstance(raw, str):
        return raw
    return bytes(raw).decode("utf-8", "replace")


def decode_json(text: str):
    """Decode one complete JSON value; raises ``ValueError`` on anything else."""
    sys.set_int_max_str_digits(0)  # JSON numbers may have any number of digits
    return json.loads(text.strip(WHITE_SPACE))


def json_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _as_float(value: int) -> float:
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


# Halves of surrogate pairs that stand alone: JSON may escape them, but UTF-8 can't hold them.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _storable(text: str) -> str:
    """The text with a replacement character for each lone surrogate."""
    return text if text.isascii() else LONE_SURROGATE.sub("\ufffd", text)


def _field(value) -> dict:
    kind = json_kind(value)
    if kind == "string":
        return {"kind": kind, "txt": _storable(value), "num": None}
    if kind == "integer":
        return {"kind": kind, "txt": str(value), "num": _as_float(value)}
    if kind == "boolean":
        return {"kind": kind, "txt": "true" if value else "false", "num": 1.0 if value else 0.0}
    if kind == "float":
        return {"kind": kind, "txt": repr(value), "num": value}
    return {"kind": kind, "txt": None, "num": None}


def _fields(obj: dict, keep) -> dict:
    if keep is None:
        return {_storable(k): _field(v) for k, v in obj.items()}
    return {k: _field(v) for k, v in obj.items() if k in keep}


def record_text(value) -> str:
    """Canonical JSON text of a decoded value (``NaN`` and infinities kept as literals, lone
    surrogates kept escaped)."""
    text = json.dumps(value, ensure_ascii=False, allow_nan=True)
    return text if text.isascii() else LONE_SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def classify_payload(raw, keep_text: bool = True, keep_fields=None):
    """Classify one payload and split it into records: ``(shape, records)``."""
    text = _text_of(raw)
    if text is None or not text.strip(WHITE_SPACE):
        return "blank", None
    try:
        value = decode_json(text)
    except (ValueError, RecursionError):
        return "malformed", None
    if isinstance(value, dict):
        shape, elements = "object", [value]
    elif isinstance(value, list):
        shape, elements = ("array" if value else "empty_array"), value
    else:
        return "scalar", None
    records = []
    for element in elements:
        is_obj = isinstance(element, dict)
        records.append({
            "record": record_text(element) if keep_text else None,
            "is_object": is_obj,
            "fields": _fields(element, keep_fields) if is_obj else None,
        })
    return shape, records


@lru_cache(maxsize=None)
def _payload_udf(keep_text: bool, keep_fields: frozenset | None):
    @F.pandas_udf(PAYLOAD_TYPE)
    def decode_payload(values: pd.Series) -> pd.DataFrame:
        shapes, records = [], []
        for raw in values:
            shape, recs = classify_payload(raw, keep_text, keep_fields)
            shapes.append(shape)
            records.append(recs)
        return pd.DataFrame({"shape": shapes, "records": records})

    # Marked non-deterministic only so the optimizer never evaluates it twice (for example once
    # under a pushed-down filter and again in the projection above it).
    return decode_payload.asNondeterministic()


def decode_payload(value: Column | str, keep_text: bool = True,
                   keep_fields: frozenset | set | None = None) -> Column:
    """``STRUCT<shape, records ARRAY<STRUCT<record, is_object, fields>>>`` for a payload column.

    ``keep_text=False`` skips the canonical record text, and ``keep_fields`` limits each record's
    field map to the named fields; jobs that only test a few fields pass both to move less data.
    """
    keep = frozenset(keep_fields) if keep_fields is not None else None
    return _payload_udf(bool(keep_text), keep)(value)


@lru_cache(maxsize=None)
def _object_udf(keep_fields: frozenset | None):
    @F.pandas_udf(OBJECT_TYPE)
    def decode_object(values: pd.Series) -> pd.DataFrame:
        kinds, fields = [], []
        for raw in values:
            text = _text_of(raw)
            kind, flds = None, None
            if text is not None:
                try:
                    value = decode_json(text)
                    kind = json_kind(value)
                    if kind == "object":
                        flds = _fields(value, keep_fields)
                except (ValueError, RecursionError):
                    kind = "malformed"
            kinds.append(kind)
            fields.append(flds)
        return pd.DataFrame({"kind": kinds, "fields": fields})

    return decode_object.asNondeterministic()


def decode_object(value: Column | str, keep_fields: frozenset | set | None = None) -> Column:
    """``STRUCT<kind, fields>`` for a JSON text column: ``kind`` is the JSON kind of the whole text
    (``malformed`` when it is not exactly one JSON value, null when the text is null) and
    ``fields`` the typed field map when it is an object."""
    keep = frozenset(keep_fields) if keep_fields is not None else None
    return _object_udf(keep)(value)


def _finite(value):
    """The value with the largest double in place of numbers that JSON can't write."""
    if isinstance(value, float) and not math.isfinite(value):
        return -sys.float_info.max if value < 0 else sys.float_info.max
    if isinstance(value, dict):
        return {k: _finite(v) for k, v in value.items()}
    return [_finite(v) for v in value] if isinstance(value, list) else value


@F.pandas_udf(T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())]))
def plain_json(values: pd.Series) -> pd.DataFrame:
    """The JSON kind of a text, as in ``decode_object``, and the same value in a form that Spark's own
    parser reads: each key once, the last of repeated ones, and no ``NaN`` or infinities."""
    rows = []
    for text in values:
        try:
            value = None if text is None else decode_json(text)
            rows.append((None, None) if text is None else (json_kind(value), json.dumps(_finite(value))))
        except (ValueError, RecursionError):
            rows.append(("malformed", None))
    return pd.DataFrame(rows, columns=["kind", "text"], dtype=object)


FILE_TYPE = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("records", T.ArrayType(T.StringType())),
])


def split_file(content: str | None, json_lines: bool):
    """``(readable, reason, records)`` for a landed file's whole content.

    A JSON file must hold one array; its elements are the records.  A JSON Lines file holds one
    value per non-blank line.  Any unreadable part makes the whole file unreadable.
    """
    if content is None:
        return False, "no content", None
    if json_lines:
        out = []
        for n, line in enumerate(content.split("\n")):
            if not line.strip(WHITE_SPACE):
                continue
            try:
                out.append(record_text(decode_json(line)))
            except (ValueError, RecursionError):
                return False, f"line {n + 1} is not valid JSON", None
        return True, None, out
    try:
        value = decode_json(content)
    except (ValueError, RecursionError):
        return False, "not valid JSON", None
    if not isinstance(value, list):
        return False, "top level is not an array", None
    return True, None, [record_text(v) for v in value]


@lru_cache(maxsize=None)
def _file_udf():
    @F.pandas_udf(FILE_TYPE)
    def decode_file(content: pd.Series, json_lines: pd.Series) -> pd.DataFrame:
        out = [split_file(c, bool(j)) for c, j in zip(content, json_lines)]
        return pd.DataFrame({"readable": [o[0] for o in out], "reason": [o[1] for o in out],
                             "records": [o[2] for o in out]})

    return decode_file.asNondeterministic()


def decode_file(content: Column | str, json_lines: Column) -> Column:
    """``STRUCT<readable, reason, records ARRAY<STRING>>`` for whole landed-file contents."""
    return _file_udf()(content, json_lines)
