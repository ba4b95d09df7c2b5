"""Every query with reference SQL returns the same rows as DuckDB on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tessera.jobs import commerce, ratings, streams, text
from tessera.plans.reference_sql import REFERENCE_SQL
from tests.conftest import as_multiset, duck_for, spark_rows

JOBS = {}
for module in (ratings, text, commerce, streams):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, request, dataset, name):
    base = request.getfixturevalue(dataset)
    df = JOBS[name](spark, base)
    got = spark_rows(df)
    con = duck_for(base)
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    g, e = as_multiset(got), as_multiset(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        pytest.fail(f"{name}: {len(got)} rows vs {len(expected)}; missing {missing}; extra {extra}")
