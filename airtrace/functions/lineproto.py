"""Time-series line-protocol text built from columns.

A line is ``measurement,tag=value,... field=value,... time``: tag values have
commas, spaces, equals signs and backslashes escaped with a backslash, line breaks
and tabs written as ``\n``, ``\r`` and ``\t``, and are left out when empty; float fields are decimals, integer fields carry an ``i`` suffix, NaN and
infinite fields are left out; the time is integer nanoseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Characters that would end a line, and the letter that stands for each behind a backslash.
CONTROLS = {"\n": "n", "\r": "r", "\t": "t"}


def escape_tag(value: Column) -> Column:
    escaped = F.regexp_replace(value, r"([,= \\])", r"\\$1")
    for control, letter in CONTROLS.items():
        escaped = F.replace(escaped, F.lit(control), F.lit(f"\\{letter}"))
    return escaped


def tag_value(text: Column, key: str) -> Column:
    """The value of a tag in a line, its escapes removed; empty if the line has no such tag."""
    written = F.regexp_extract(text, rf",{key}=((?:[^\\, ]|\\.)*)", 1)
    controls = F.create_map(*[F.lit(x) for control, letter in CONTROLS.items() for x in (f"\\{letter}", control)])
    plain = lambda part: F.when(part.startswith("\\"), F.coalesce(F.try_element_at(controls, part), F.substring(part, 2, 1))).otherwise(part)
    unescaped = F.array_join(F.transform(F.regexp_extract_all(written, F.lit(r"\\.|[^\\]+"), F.lit(0)), plain), "")
    return F.when(text.contains("\\"), unescaped).otherwise(written)


def field_value(text: Column, key: str) -> Column:
    """The text of a field in a line without its integer suffix; null if the line has no such field."""
    return F.nullif(F.regexp_extract(text, rf"[ ,]{key}=([^, ]+?)i?[, ]", 1), F.lit(""))


def field_texts(text: Column) -> Column:
    """All fields of a line as a map from their names to their text without integer suffixes."""
    fields = F.substring_index(F.substring_index(text, " ", -2), " ", 1)
    return F.transform_values(F.str_to_map(fields, F.lit(","), F.lit("=")), lambda key, value: F.rtrim(value, F.lit("i")))


def line_time(text: Column) -> Column:
    """The instant at the end of a line."""
    nanos = F.regexp_extract(text, r" (-?\d+)$", 1).cast("decimal(20, 0)")
    return F.timestamp_micros(F.floor(nanos / 1000).cast("bigint"))


def _is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def tag_part(key: str, value: Column) -> Column:
    """``,key=value``, or null when the value is null or empty."""
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(f",{key}="), escape_tag(value)))


def float_field(key: str, value: Column) -> Column:
    """``key=decimal``, or null when the value is null, NaN or infinite."""
    return F.when(_is_finite(value), F.concat(F.lit(f"{key}="), value.cast("double").cast("string")))


def int_field(key: str, value: Column) -> Column:
    """``key=<n>i``, or null when the value is null."""
    return F.when(value.isNotNull(), F.concat(F.lit(f"{key}="), value.cast("bigint").cast("string"), F.lit("i")))


def epoch_nanos(ts: Column) -> Column:
    return (F.unix_micros(ts) * F.lit(1000)).cast("string")


def line(measurement: str, tags: list[tuple[str, Column]], floats: list[tuple[str, Column]],
         ints: list[tuple[str, Column]], time: Column) -> Column:
    """One line-protocol record from tag, float-field and integer-field columns."""
    tag_text = F.concat_ws("", *[tag_part(k, v) for k, v in tags])
    field_text = F.concat_ws(",", *[float_field(k, v) for k, v in floats], *[int_field(k, v) for k, v in ints])
    return F.concat(F.lit(measurement), tag_text, F.lit(" "), field_text, F.lit(" "), epoch_nanos(time))
