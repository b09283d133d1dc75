"""Reading replies under the fixed schema, on made-up replies that cover every rule."""

from __future__ import annotations

import pytest

from depwatch.functions.status import with_status

# Made-up replies for the test; addresses and ids are invented.
CASES = [
    ('{"status":"complete","address":"a1","incomingCoin":0.25,"outgoingCoin":"3.50","transaction":"tx-1"}',
     None, {"status": "complete", "incomingCoin": 0.25, "outgoingCoin": "3.50"}),
    ('{"status":"complete","address":"a1","outgoingCoin":0.50}', None, {"outgoingCoin": "0.5"}),
    ('{"status":"complete","address":"a1","outgoingCoin":3}', None, {"outgoingCoin": "3"}),
    ('{"status":"complete","address":"a1","incomingCoin":"1.5"}', "bad_type", {}),
    ('{"status":"complete","address":123}', "bad_type", {}),
    ('{"status":"complete","address":"a1"}', None, {"incomingCoin": None}),
    ('{"status":"complete","address":"a1","extra":{"x":[1,2]}}', None, {"address": "a1"}),
    ('{"Status":"complete","address":"a1"}', None, {"status": None}),
    ('{"status":"Complete"}', None, {"status": "Complete"}),
    ('{"status":null,"address":"a1"}', None, {"status": None}),
    ('{"error": "unable to obtain response from https://x.invalid/a1"}', None,
     {"status": None, "error": "unable to obtain response from https://x.invalid/a1"}),
    ('{"status":"error","error":"Dirección desconocida"}', None, {"error": "Dirección desconocida"}),
    ('[1,2]', "not_object", {}),
    ('"text"', "not_object", {}),
    ('{"status":"complete"', "not_json", {}),
    ("{'status':'complete'}", "not_json", {}),
    ("<html><body>502</body></html>", "not_json", {}),
    ('{"status":"complete"} and more', "not_json", {}),
    ('{"status":"complete"} {"status":"complete"}', "not_json", {}),
    ('{"status":"complete"},{"status":"complete"}', "not_json", {}),
    ("", "empty", {}),
    (" \t\r\n", "empty", {}),
    (None, "null_value", {}),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    return {r.i: r.s for r in with_status(df, "t", "s").collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reason_and_fields(parsed, index):
    _, reason, fields = CASES[index]
    s = parsed[index]
    assert s.reason == reason
    assert s.corrupt == (reason is not None)
    if reason is not None:
        assert all(s[f] is None for f in ("status", "address", "incomingCoin", "outgoingCoin"))
    for name, value in fields.items():
        assert s[name] == value


def test_json_types_and_reason_are_each_bound_once(spark):
    texts = spark.range(3).selectExpr("cast(id as string) as text")
    plan = with_status(texts, "text", "s").select("s.*")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 3 and plan.count("not_json") == 1
