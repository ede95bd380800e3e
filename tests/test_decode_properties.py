"""Property test: the Spark decoder agrees with a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtrace.operators import ingest
from airtrace.schemas import MESSAGE_SCHEMA

NUMBER_FIELDS = ["latitude", "longitude", "temperature", "humidity", "co2_ppm", "pm2_5", "pm10", "aqi"]
STRING_FIELDS = ["sensor_id", "location", "timestamp"]
MISSING = object()

# Values a field may take in a made-up message, including mistyped and special ones.
field_values = st.one_of(
    st.just(MISSING), st.none(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(float),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "INF", "+INF", "n/a", "21.5", "", "aq-1", "Ünïcode 7"]),
    st.booleans(), st.just({"nested": 1}),
)
fields = st.fixed_dictionaries({f: field_values for f in NUMBER_FIELDS + STRING_FIELDS})
# Objects inside a message may have fields of the same names, before and after its own.
messages = st.lists(st.tuples(fields, fields, fields), min_size=1, max_size=40)


def encode(first: dict, message: dict, last: dict) -> str:
    sent = lambda part: {k: v for k, v in part.items() if v is not MISSING}
    return json.dumps({"meta": {"deep": sent(first)}, **sent(message), "old": [sent(last)]})


def expected_number(v):
    if v is MISSING or v is None or isinstance(v, (bool, dict)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}.get(v)


def expected_string(v):
    if v is MISSING or v is None or isinstance(v, (bool, dict)):
        return "skip"
    return v if isinstance(v, str) else json.dumps(v)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(messages)
def test_decoder_agrees_with_python(spark, batch):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 0, None, encode(*m).encode(), t0) for i, m in enumerate(batch)]
    decoded = {r["message_offset"]: r for r in
               ingest.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for i, (_, m, _) in enumerate(batch):
        r = decoded[i]
        assert r["decodable"] is True
        for f in NUMBER_FIELDS:
            assert same(r[f], expected_number(m[f])), (f, m[f], r[f])
        for f in STRING_FIELDS:
            want = expected_string(m[f])
            if want != "skip":
                assert r[f] == want, (f, m[f], r[f])
            elif m[f] is MISSING or m[f] is None:
                assert r[f] is None
