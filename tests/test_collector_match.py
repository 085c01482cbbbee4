"""Collector matching by name containment equals a brute-force comparison."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labledger.operators.profitability import match_collector

ALPHABET = "ab%_ A"
names = st.text(alphabet=ALPHABET, min_size=0, max_size=7)


def _brute(needles, rows):
    out = {}
    for n in needles:
        hit = None
        if n is not None:
            for rid, practice, collector, june in sorted(rows, key=lambda r: r[0]):
                if practice is not None and n in practice:
                    hit = (collector, june)
                    break
        flag = "Y" if hit and hit[0] not in (None, "") else "N"
        out[n] = (flag, hit[1] if hit else 0.0)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=8, unique=True),
       st.lists(st.tuples(st.one_of(st.none(), names), st.sampled_from([None, "", "C1", "C2"])), max_size=8))
def test_match_equals_brute_force(spark, needles, collector_rows):
    rows = [(i + 1, p, c, float(i + 1)) for i, (p, c) in enumerate(collector_rows)]
    coll = spark.createDataFrame(rows, "id bigint, practice string, collector string, june_amount double")
    got = {r["practice_name"]: (r["collector"], float(r["collector_cost"]))
           for r in match_collector(spark.createDataFrame([(n,) for n in needles], "practice_name string"),
                                    coll).collect()}
    assert got == _brute(needles, rows)
