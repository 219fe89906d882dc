"""Randomised checks against brute force on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wrenchlake.functions.times import parse_lenient, parse_strict_minute

ALPHABET = "抖动灯a+( ）"
texts = st.text(alphabet=ALPHABET, max_size=8)


digits = st.integers(min_value=0, max_value=99)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1990, 2030), digits, digits, digits, digits,
                          st.sampled_from(["-", "/"]), st.sampled_from(["", " ", "  "])),
                min_size=1, max_size=10))
def test_strict_time_implies_equal_lenient(spark, parts):
    texts = [f"{pad}{y:04d}{sep}{mo:02d}{sep}{d:02d} {h:02d}:{mi:02d}"
             for y, mo, d, h, mi, sep, pad in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_strict_minute(F.col("t")).alias("s"), parse_lenient(F.col("t")).alias("l"))
    for row in df.collect():
        y, mo, d, h, mi = (int(row.t.strip()[i:j]) for i, j in ((0, 4), (5, 7), (8, 10), (11, 13), (14, 16)))
        try:
            real = dt.datetime(y, mo, d, h, mi)
        except ValueError:
            real = None
        strict_form = row.t == row.t.strip() and "/" not in row.t
        assert row.s == (real if strict_form else None)
        assert row.l == real


MODELS = st.one_of(st.none(), st.sampled_from(["车A", "车B", "车A "]))
MILEAGE = st.one_of(st.none(), st.integers(0, 40_000).map(lambda m: m - m % 2500))
fault_rows = st.tuples(st.sampled_from(["F1", "F2", "F3", "F4", "F5"]), st.one_of(st.none(), texts),
                       MODELS, MILEAGE)
request_rows = st.tuples(st.one_of(st.none(), texts), MODELS, MILEAGE)


def brute_force_tiers(requests, faults):
    out = set()
    for rid, (symptom, model, mileage) in enumerate(requests):
        def tier(f):
            _, text, f_model, f_mileage = f
            if symptom is None or text is None or symptom not in text:
                return None
            same = model is not None and f_model is not None and model == f_model
            near = mileage is not None and f_mileage is not None and abs(mileage - f_mileage) < 10_000
            return 1 if same and near else 2 if same else 3
        tiers = [(tier(f), f[0]) for f in faults]
        found = [t for t, _ in tiers if t is not None]
        if found:
            best = min(found)
            out |= {(rid, best, fid) for t, fid in tiers if t is not None and t <= best}
    return out
