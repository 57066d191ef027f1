"""Property test: panel scans agree with a direct per-entity computation on random small panels."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit import panel as pk
from panelkit.panel import Panel

ROW = st.tuples(
    st.integers(1, 3),
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.integers(-2, 5)),
)


def _expected(rows):
    by = {}
    for i, (e, t, v) in enumerate(rows):
        by.setdefault(e, []).append((t, i, v))
    out = {}
    for e, items in by.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] if x[0] is not None else 0, x[1]))
        vals = [v for _, _, v in items]
        for pos, (t, i, v) in enumerate(items):
            past = [x for x in vals[: pos + 1] if x is not None]
            later = [x for x in vals[pos + 1:] if x is not None]
            ahead = [x for x in vals[pos:] if x is not None]
            out[i] = (
                past[-1] if past else None,
                later[0] if later else None,
                sum(past) if past else None,
                min(ahead) if ahead else None,
                vals[pos - 1] if pos > 0 else None,
                vals[pos + 1] if pos + 1 < len(vals) else None,
                pos + 1,
                len(vals),
            )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(1, 6))
def test_scan_matches_direct_computation(spark, rows, block):
    base = dt.datetime(2021, 1, 1)
    data = [(e, base + dt.timedelta(days=t) if t is not None else None, i, v) for i, (e, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "e long, t timestamp_ntz, i long, v long")
    aggs = [
        pk.last_value("v", "last"), pk.next_value("v", "next"), pk.running_sum("v", "sum"),
        pk.future_min("v", "fmin"), pk.previous_row("v", "prev"), pk.following_row("v", "follow"),
        pk.row_number("rn"), pk.entity_count("n"),
    ]
    out = pk.scan(df, Panel("e", ("t", "i")), aggs, rows_per_block=block)
    got = {r.i: (r["last"], r["next"], r["sum"], r["fmin"], r["prev"], r["follow"], r["rn"], r["n"]) for r in out.collect()}
    assert got == _expected(rows)
