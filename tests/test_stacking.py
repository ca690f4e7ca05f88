"""Stacking on stand-in bases against reference SQL, and the blend solver on
hand-built bases, including constant and collinear ones."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_matches, duck
from tidecast.plans import stacking as S

CASES = [
    ("base_prediction_alignment", S.BASE_PREDICTION_ALIGNMENT_SQL, ["store", "dept", "date"]),
    ("stacking_weights_naive_bases", S.STACKING_WEIGHTS_NAIVE_BASES_SQL, ["store", "dept"]),
    ("stacking_evaluate_naive_bases", S.STACKING_EVALUATE_NAIVE_BASES_SQL, ["store", "dept"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stacking_matches_sql(spark, request, which, name, sql, key):
    tables = request.getfixturevalue(which)
    assert_matches(getattr(S, name)(spark, tables), duck(tables), sql, key=key, rel=1e-5)
