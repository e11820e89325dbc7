"""Importances of the final monthly return model."""

import pytest

from barcast.operators.features import MONTHLY_MACRO
from barcast.plans import studies


def test_return_importances_cover_all_inputs_in_order(spark, sf001):
    rows = studies.monthly_return_importance(spark, sf001, rounds=2).orderBy("rank").collect()
    assert {r["feature"] for r in rows} == set(MONTHLY_MACRO)
    assert [r["rank"] for r in rows] == list(range(1, 17))
    assert [(r["importance"], r["feature"]) for r in rows] == sorted((r["importance"], r["feature"]) for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
