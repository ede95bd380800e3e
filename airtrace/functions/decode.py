"""Column functions that decode message values and parse reading times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrace.schemas import READING_FIELDS

_CORRUPT = "_corrupt_record"

# A message value is parsed inside a wrapper object, so that text after its end
# is an error. The corrupt column gets the text of any value that the parser
# could not read completely.
def _parse_schema(fields: list[str] | None) -> T.StructType:
    wanted = [T.StructField(n, t, True) for n, t in READING_FIELDS if fields is None or n in fields]
    return T.StructType([T.StructField("value", T.StructType(wanted)), T.StructField(_CORRUPT, T.StringType(), True)])


_STRICT = {"allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

# ISO-8601 instants accepted as event times: a calendar date, optionally
# followed by T or a space, hh:mm, optional :ss with an optional fraction, and
# an optional Z or +hh:mm / -hh:mm offset; surrounding white space is ignored.
ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?\s*$"
_WHITE_SPACE = " \t\n\r\f\u000b"
# The complete form, which Spark reads as it stands.
_COMPLETE_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit("}"))


def _as_map(text: Column) -> Column:
    """The top-level fields of a JSON object as text; null for anything else."""
    return F.from_json(_wrapped(text), "value map<string,string>", _STRICT)["value"]


def parse_reading(value_text: Column, fields: list[str] | None = None) -> Column:
    """Parse JSON text into a struct: ``value`` with the reading fields, and ``_corrupt_record``.

    ``fields`` names those to read (default: all). Field names match
    case-sensitively; missing fields are null and extra fields are ignored. What could not be read is null without affecting the
    other fields and sets ``_corrupt_record``.
    """
    return F.from_json(_wrapped(value_text), _parse_schema(fields), _PARSE_OPTIONS)


def reading_field(value_text: Column, parsed: Column, name: str) -> Column:
    """One field of a ``parse_reading``, taken from the top level of the value only.

    A number in a string field gives its text as written. In a number field
    NaN, Infinity and -Infinity are kept, bare or quoted; the parser's other
    spellings of infinity give null. Both need a second parse, which runs only
    for the few values concerned.
    """
    value = parsed["value"][name]
    if isinstance(dict(READING_FIELDS)[name], T.StringType):
        # The parser rewrites numbers, but not once they stand in quotes.
        quoted = F.regexp_replace(value_text, rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', f'"{name}":"$1"')
        written = _as_map(quoted)[name]
        return F.when(value.rlike(r"^-?[0-9.eE+-]+$"), written).otherwise(value)
    spelling = F.btrim(_as_map(value_text)[name], F.lit('"'))
    known = spelling.isin("Infinity", "-Infinity")
    return F.when(F.abs(value) == F.lit(float("inf")), F.when(known, value)).otherwise(value)


def is_json_object(value_text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object in valid UTF-8, given its ``parse_reading``.

    A fully read value is an object. When the parser flagged the value, it is
    still an object if it parses as a JSON map; that second parse runs only
    for flagged values (mistyped fields, truncated or non-object text).
    """
    return F.coalesce(F.is_valid_utf8(value_text), F.lit(False)) & (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[_CORRUPT].isNull(), parsed["value"].isNotNull())
        .otherwise(_as_map(value_text).isNotNull())
    )


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text -> UTC instant; null for anything else, never an error.

    A Z or +hh:mm offset is applied, no offset means UTC, a bare date is its
    midnight, and fraction digits past microseconds are dropped. Epoch
    numbers, other date orders and words give null.

    Text in the canonical form ``yyyy-MM-ddTHH:mm:ss[.f]+zone`` is read as it
    is. For other text one regular-expression test validates it; the canonical
    form is then assembled from fixed positions, so the result does not depend
    on the session time zone.
    """
    s = F.btrim(text, F.lit(_WHITE_SPACE))
    n = F.length(s)
    zone_len = (
        F.when(n <= 10, F.lit(0))
        .when(F.substring(s, -1, 1) == "Z", F.lit(1))
        .when(F.substring(s, -6, 1).isin("+", "-"), F.lit(6))
        .otherwise(F.lit(0))
    )
    return F.when(text.rlike(_COMPLETE_INSTANT), F.try_to_timestamp(text)).otherwise(_canonical(s, n, zone_len, text))


def _canonical(s: Column, n: Column, zone_len: Column, text: Column) -> Column:
    # Positions: date 1-10, separator 11, hh:mm 12-16, then :ss[.f], then the zone.
    date = F.substring(s, 1, 10)
    hhmm = F.substring(s, 12, 5)
    rest = s.substr(F.lit(17), n - F.lit(16) - zone_len)
    zone = F.when(zone_len == 0, F.lit("Z")).otherwise(s.substr(n - zone_len + F.lit(1), zone_len))
    stamp = F.when(n <= 10, F.concat(date, F.lit("T00:00:00Z"))).otherwise(
        F.concat(date, F.lit("T"), hhmm, F.when(rest == "", F.lit(":00")).otherwise(rest), zone))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(stamp))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """An instant truncated to a multiple of ``seconds`` since the epoch (UTC hours, minutes)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))
