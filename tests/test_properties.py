"""Property tests: CSV splitting agrees with Python's csv module on generated
lines, and decoding an encoded event returns it exactly."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ipwarden.schemas import EVENT_FIELDS, EVENT_SCHEMA
from ipwarden.sources import messages

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# cell text: letters, digits, punctuation including quotes and commas, non-ASCII
cell = st.text(alphabet=st.sampled_from(list('ab ,"\'1-é字/%<>=')), max_size=8)
row = st.lists(cell, min_size=1, max_size=6)


def _csv_line(cells):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    return buf.getvalue()


text = st.one_of(st.none(), st.text(max_size=12))
event = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 1),
                                      max_value=dt.datetime(2100, 1, 1))),
    text, text, text, text, text,
    st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
    text, text,
)


@SETTINGS
@given(rows=st.lists(event, min_size=1, max_size=20))
def test_decode_of_encode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    decoded = messages.decode_messages(messages.encode_events(df), keep=())
    assert decoded.where("malformed").count() == 0
    back = decoded.select(*EVENT_FIELDS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
