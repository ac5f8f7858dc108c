"""Every report with reference SQL matches it, on sf0.01 and on the odd
tables (nulls, repeated rows, repeated keys)."""

import pytest

from compare import assert_same_rows, duck_connect
from tidewater.plans import activity, audit, orders, posts, scores, topics

MODULES = [orders, scores, audit, activity, topics, posts]
HELPERS = {"DECODED_FILE_EVENTS_SQL", "DECODED_TOPIC_EVENTS_SQL", "DECODED_ACTIVITY_SQL",
           "DECODED_DISTINCT_ACTIVITY_SQL", "EXACT_HOURLY_DISTINCT_USERS_SQL"}

CASES = [(m, name[:-4].lower(), name) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and name not in HELPERS]


def test_every_reference_has_a_report():
    for m, fn, sql in CASES:
        assert hasattr(m, fn), f"{m.__name__}.{sql} has no report {fn}"


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf001": (sf001, duck_connect(sf001)), "odd": (odd, duck_connect(odd))}


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, cons, data, module, fn, sql):
    path, con = cons[data]
    assert_same_rows(getattr(module, fn)(spark, path), con, getattr(module, sql))
