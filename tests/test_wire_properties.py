"""Random records of every log type, generated from the wire layouts themselves."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from adtally.schemas import FLOAT, INT, LONG, STRING, Array, LogType, Optional, Record
from adtally.sources.decode import decoded_fields
from adtally.sources.wire import make_decoder, make_encoder, make_validator
from adtally.sources.wire_arrow import encode_batch


def values_of(t):
    """A strategy for values of wire type ``t`` (tuples for records), made up for the tests."""
    if isinstance(t, Optional):
        return st.none() | values_of(t.inner)
    if isinstance(t, Array):
        return st.lists(values_of(t.item), max_size=3)
    if isinstance(t, Record):
        return st.tuples(*[values_of(ft) for _, ft in t.fields])
    return {
        INT: st.integers(-(2**31), 2**31 - 1),
        LONG: st.integers(-(2**63), 2**63 - 1),
        FLOAT: st.floats(width=32, allow_nan=False),
        STRING: st.text(max_size=6),
    }[t]


RECORDS = st.sampled_from(list(LogType)).flatmap(lambda lt: st.tuples(st.just(lt), values_of(lt.record)))
FAST = settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@FAST
@given(RECORDS)
def test_round_trip_every_log_type(case):
    lt, row = case
    value, missing = make_encoder(lt.record)(row)
    assert missing is None
    assert make_decoder(lt.record)(value) == row
    assert make_validator(lt.record)(value)


@FAST
@given(RECORDS)
def test_every_strict_prefix_is_unreadable(case):
    lt, row = case
    value, _ = make_encoder(lt.record)(row)
    check = make_validator(lt.record)
    assert not any(check(value[:cut]) for cut in range(len(value)))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.sampled_from(list(LogType)).flatmap(
        lambda lt: st.tuples(st.just(lt), st.lists(values_of(lt.record), max_size=8))
    )
)
def test_column_encoder_equals_row_encoder(case):
    lt, rows = case
    arrow_type = to_arrow_type(T.StructType(decoded_fields(lt.record)))
    values, missing = encode_batch(pa.array(rows, type=arrow_type), lt.record)
    expected = [make_encoder(lt.record)(r) for r in rows]
    assert values.to_pylist() == [v for v, _ in expected]
    assert missing.to_pylist() == [m for _, m in expected]
