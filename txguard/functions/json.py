"""JSON codecs for scoring records, request bodies and prediction messages.

Encoding uses ``to_json`` (null fields are left out, numbers are written so
that they read back to the same double). Decoding uses ``from_json`` with the
declared scoring schema, which is strict per field: an integer field takes
only a JSON integer in range (``4.0`` and ``"7"`` give null), a double field
takes only a JSON number, a time takes text of a full ISO-8601 date and time with ``T`` or a space, an
optional fraction and an optional offset, and is UTC when it has none. A
value that is null or not exactly one JSON object is *malformed*: all of its
fields are null. JSON has no sign for infinity; it is written as ``1e999``,
a number that reads back as infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txguard.schemas import SCORING_FIELDS, SCORING_SCHEMA

# Time formats on the wire.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_STRICT = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Times are decoded as text first, as Spark would take numbers and parts of a time too.
_TEXT_TIMES = T.StructType(
    [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in SCORING_SCHEMA]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(fields: list[str], time_format: str = MESSAGE_TIME_FORMAT) -> Column:
    """A JSON object of ``fields`` in order, times in UTC with ``time_format``."""
    text = F.to_json(
        F.struct(*[F.col(f) for f in fields]),
        {"timestampFormat": time_format, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    # Plain text is searched much faster than by a pattern, and hardly a record has an infinity.
    for sign in ("", "-"):
        text = F.replace(text, F.lit(f':"{sign}Infinity"'), F.lit(f":{sign}1e999"))
    return text


def is_json_object(value) -> Column:
    """True when ``value`` is one complete JSON object (possibly empty) and nothing else."""
    value = _col(value)
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    strict = F.from_json(value, "map<string,string>", _STRICT).isNotNull()
    return F.coalesce(F.json_object_keys(value).isNotNull() & alone & strict, F.lit(False))


def _strict_time(text: Column) -> Column:
    zoned = F.when(text.rlike("(Z|[+-][0-9]{2}:[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIME), zoned.try_cast("timestamp"))


def _all_fields(kind: str) -> T.StructType:
    """The scoring fields, each read as ``kind``."""
    fields = T.StructType()
    for name in SCORING_FIELDS:
        fields = fields.add(name, kind)
    return fields


def _loose_number(found: Column, field: T.StructField) -> Column:
    strict, number, text = (found[reading][field.name] for reading in ("record", "numbers", "texts"))
    if isinstance(field.dataType, T.DoubleType):
        return F.coalesce(strict, F.when(number.isNull() & text.rlike(r"^-?[0-9]+([.][0-9]+)?$"), text.try_cast("double")))
    whole = F.when(number.isNotNull() & (number == F.floor(number)), text.try_cast("decimal(38,0)"))
    whole = F.coalesce(whole, F.when(number.isNull() & text.rlike("^-?[0-9]+$"), text.try_cast("decimal(38,0)")))
    return F.coalesce(strict, whole.try_cast(field.dataType))


def judge_scoring_json(value, required: tuple[str, ...] = tuple(SCORING_FIELDS), loose: bool = False) -> Column:
    """The 18 scoring fields of a JSON value and ``reasons``, as one struct.

    ``reasons`` is ``['malformed']`` for a value that is not a JSON object, with
    all fields null, else the names of ``required`` fields that are absent, null
    or mistyped, in wire order; it is empty for a valid record.

    With ``loose``, an integer field also takes a JSON number with a whole value
    and text that is a decimal integer, a double field also text that is a plain
    decimal number.

    Fields are taken within a lambda over a one-item array, so that the value
    is parsed once, however many of them a query uses.
    """
    readings = {"record": _TEXT_TIMES} | ({"numbers": _all_fields("double"), "texts": _all_fields("string")} if loose else {})
    parsed = F.struct(is_json_object(value).alias("whole"), *[F.from_json(_col(value), t, _STRICT).alias(n) for n, t in readings.items()])

    def typed(found: Column) -> Column:
        fields = {f.name: found["record"][f.name] for f in SCORING_SCHEMA}
        fields["ts"] = _strict_time(fields["ts"])
        if loose:
            fields |= {f.name: _loose_number(found, f) for f in SCORING_SCHEMA if f.name != "ts"}
        return F.struct(found["whole"].alias("whole"), *[F.when(found["whole"], c).alias(n) for n, c in fields.items()])

    def judged(record: Column) -> Column:
        missing = F.array_compact(F.array(*[F.when(record[f].isNull(), F.lit(f)) for f in required]))
        reasons = F.when(record["whole"], missing).otherwise(F.array(F.lit("malformed")))
        return F.struct(*[record[f].alias(f) for f in SCORING_FIELDS], reasons.alias("reasons"))

    return F.transform(F.transform(F.array(parsed), typed), judged)[0]


def probability_vector(p_fraud) -> Column:
    """``{"type": 1, "values": [1 - p, p]}``: a dense ML vector on the wire."""
    p = _col(p_fraud)
    return F.struct(F.lit(1).cast("tinyint").alias("type"), F.array(F.lit(1.0) - p, p).alias("values"))
