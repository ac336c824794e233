"""Leads posted as JSON. All request bodies here are made up for the tests."""

import json
import math
import re

import pytest

from leadlens.operators.requests import read_requests
from leadlens.plans import batches
from leadlens.schema import CATEGORICAL_FEATURES, DOUBLE_FEATURES, FEATURES, NUMERIC_FEATURES
from leadlens.sources import tables

BODY, AGE, DEAL, SOURCE = ["body"], ["customer_age"], ["deal_value_usd"], ["lead_source"]
CASES = [
    (None, BODY),
    ("", BODY),
    ("{", BODY),
    ("[]", BODY),
    ("null", BODY),
    ('[{"customer_age": 41}]', BODY),
    ('{"customer_age": 41} ok', BODY),
    ('{"customer_age": 41}}', BODY),
    ("{}, {}", BODY),
    ("{}] x [{}", BODY),
    ("{'customer_age': 41}", BODY),
    ('{"customer_age": 041}', BODY),
    ('{"customer_age": NaN}', BODY),
    ('{"customer_age": 41,}', BODY),
    ("{}", []),
    (' \n{"customer_age": 41}\t', []),
    ('{"Customer_Age": "x", "other": {"a": 1, "a": 2}}', []),
    ('{"customer_age": "x", "customer_age": 41}', []),
    ('{"customer_age": 41, "customer_age": "x"}', AGE),
    ('{"customer_age": "x", "customer_age": null}', []),
    ('{"customer_age": true, "deal_value_usd": false}', []),
    ('{"customer_age": "true"}', AGE),
    ('{"customer_age": 41.0}', []),
    ('{"customer_age": 41.5}', AGE),
    ('{"customer_age": 4.15e1}', AGE),
    ('{"customer_age": 4.1e1}', []),
    ('{"customer_age": " +41.0\\t"}', []),
    ('{"customer_age": "410e-1"}', []),
    ('{"customer_age": "41e-1"}', AGE),
    ('{"customer_age": "1e300"}', []),
    ('{"customer_age": 41.00000000000000000000001}', AGE),
    ('{"deal_value_usd": "NA"}', DEAL),
    ('{"deal_value_usd": ""}', DEAL),
    ('{"deal_value_usd": "1,000"}', DEAL),
    ('{"deal_value_usd": 1e400}', DEAL),
    ('{"deal_value_usd": "1e400"}', DEAL),
    ('{"deal_value_usd": [1]}', DEAL),
    ('{"deal_value_usd": {"a": 1, "a": 2}}', DEAL),
    ('{"lead_source": ""}', []),
    ('{"lead_source": "NA"}', []),
    ('{"lead_source": 5}', SOURCE),
    ('{"lead_source": {"a": 1}}', SOURCE),
    ('{"lead_source": 5, "customer_age": "x", "deal_value_usd": []}', DEAL + AGE + SOURCE),
]


def test_wrong_fields_are_named(spark):
    rows = [(i, None, body) for i, (body, _) in enumerate(CASES)]
    found = read_requests(spark.createDataFrame(rows + rows[:3], "request_id long, received_at timestamp, body string"))
    bad = {r["request_id"]: r["bad_fields"] for r in found.collect()}
    assert [(body, bad[i]) for i, (body, _) in enumerate(CASES)] == CASES


def _expected(body):
    """Values and wrong fields of a body by Python's own JSON reader."""
    try:
        fields = json.loads(body, parse_constant=lambda _: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return {}, ["body"]
    if not isinstance(fields, dict):
        return {}, ["body"]
    values, wrong = {}, []
    for c in FEATURES:
        x = fields.get(c)
        if x is None:
            continue
        if c in CATEGORICAL_FEATURES:
            ok = isinstance(x, str)
        else:
            if isinstance(x, str) and re.fullmatch(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", x):
                x = float(x)
            ok = isinstance(x, (int, float)) and math.isfinite(x) and (c in DOUBLE_FEATURES or float(x).is_integer())
        if ok:
            values[c] = x
        else:
            wrong.append(c)
    return values, wrong


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answers_follow_the_posted_fields(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    answers = {r["request_id"]: r for r in batches.answer_lead_requests(spark, tables_dir).collect()}
    posted = {r["request_id"]: r["body"] for r in tables.lead_requests(spark, tables_dir).collect()}
    assert answers.keys() == posted.keys()
    for key, body in posted.items():
        values, wrong = _expected(body)
        answer = answers[key].asDict()
        assert answer["bad_fields"] == wrong and answer["success"] == (not wrong), body
        if wrong:
            assert all(answer[c] is None for c in list(answer)[4:])
            continue
        assert {c: answer[c] for c in values} == values
        assert all(answer[c] is not None for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES)
        assert (answer["lead_score"] is None) == (answer["recommendation"] is None)
