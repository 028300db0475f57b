"""The bucketed neighbour operators equal a plain per-key scan in order, for any bucket
width, including keys that hold most rows and buckets with no rows of a key."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homewire.operators import ordered as O

rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.sampled_from(["a", "b", None]), st.integers(0, 50)),
    min_size=1,
    max_size=80,
)


def _frame(spark, data):
    # Order values are unique and spread out, like arrival sequence numbers.
    recs = [(k, (i + 1) * 1000 + 7, v, n) for i, (k, v, n) in enumerate(data)]
    return spark.createDataFrame(recs, "k string, s long, v string, n int"), pd.DataFrame(recs, columns=["k", "s", "v", "n"])


def _same(a, b):
    return all((x is None and (y is None or y != y)) or x == y for x, y in zip(a, b)) and len(a) == len(b)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([1, 999, 5000, 10**9]))
def test_neighbours_match_scan(spark, data, width):
    df, pdf = _frame(spark, data)
    pdf = pdf.sort_values("s")
    prev = O.previous_values(df, ["k"], [F.col("s")], ["v", "n"], width).toPandas().set_index("s").sort_index()
    want_prev = pdf.groupby("k")["n"].shift(1)
    assert _same(list(prev["prev_n"].astype(object).where(prev["prev_n"].notna(), None)),
                 list(want_prev.astype(object).where(want_prev.notna(), None)))
    nxt = O.previous_values(df, ["k"], [F.col("s")], ["n"], width, prefix="next_", descending=True)
    nxt = nxt.toPandas().set_index("s").sort_index()
    want_next = pdf.groupby("k")["n"].shift(-1)
    assert _same(list(nxt["next_n"].astype(object).where(nxt["next_n"].notna(), None)),
                 list(want_next.astype(object).where(want_next.notna(), None)))
    ff = O.fill_forward(df, ["k"], [F.col("s")], "v", "ff", width).toPandas().set_index("s").sort_index()
    want_ff = pdf.groupby("k")["v"].ffill()
    assert list(ff["ff"].where(ff["ff"].notna(), None)) == list(want_ff.where(want_ff.notna(), None))
    mx = O.running_max_before(df, [], [F.col("s")], "n", "mx", width).toPandas().set_index("s").sort_index()
    want_mx = pdf.set_index("s")["n"].cummax().shift(1)
    assert _same(list(mx["mx"].astype(object).where(mx["mx"].notna(), None)),
                 list(want_mx.astype(object).where(want_mx.notna(), None)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([1, 3000, 10**9]))
def test_runs_match_scan(spark, data, width):
    df, pdf = _frame(spark, data)
    want = []
    for k, g in pdf.sort_values("s").groupby("k"):
        runs = []
        for s, v in zip(g.s, g.v):
            if not runs or runs[-1][2] != v:
                runs.append([k, int(s), v, 0])
            runs[-1][3] += 1
        for i, r in enumerate(runs):
            want.append((*r, runs[i + 1][1] if i + 1 < len(runs) else None))
    got = O.runs(df, ["k"], "s", "v", width).select("k", "start", "v", "n_rows", "end").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_equal_depth_buckets_split_a_dense_burst(spark):
    # A third of the rows arrive in a burst of consecutive seq values; the rest are spread
    # out.  Fixed-width buckets would put the whole burst in one bucket.
    spread = [(("k%d" % (i % 3)), i * 1_000_000) for i in range(600)]
    burst = [("hot", 300_000_000 + i) for i in range(300)]
    df = spark.createDataFrame(spread + burst, "k string, s long")
    b = O.buckets(df, "s", target_rows=50)
    sizes = [r["count"] for r in O._prepare(df, ["k"], [F.col("s")], b, False)[0].groupBy("_bkt").count().collect()]
    assert max(sizes) <= 100
    fixed = O.bucket_width(df, "s", target_rows=50)
    fixed_sizes = [r["count"] for r in O._prepare(df, ["k"], [F.col("s")], fixed, False)[0].groupBy("_bkt").count().collect()]
    assert max(fixed_sizes) >= 300
    got = O.previous_values(df, ["k"], [F.col("s")], ["s"], b, prefix="p_").collect()
    last = {}
    for r in sorted(got, key=lambda r: r.s):
        assert r.p_s == last.get(r.k)
        last[r.k] = r.s
