"""Request normalisation checked against a plain-Python reading of the rules."""

from __future__ import annotations

import os
import re

import pytest

from cartlytics.ml.scoring import normalise_requests
from cartlytics.schemas import LIST_INPUTS, NUMERIC_INPUTS
from cartlytics.tables import read_table
from tests.conftest import data_dir

FOLDERS = [f for f in [data_dir("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]
           if os.path.isdir(f)]


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def ids(text):
    return "-".join(p.strip() for p in (text or "").split("-") if p.strip())


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalised_requests_follow_the_rules(spark, folder):
    raw = read_table(spark, folder, "score_requests")
    want = {}
    for r in raw.collect():
        nums = [number(r[c]) for c in NUMERIC_INPUTS]
        want[r["request_id"]] = (tuple(nums), tuple(ids(r[c]) for c in LIST_INPUTS),
                                 sum(v is None for v in nums))
    got = {r["request_id"]: (tuple(r[c] for c in NUMERIC_INPUTS), tuple(r[c] for c in LIST_INPUTS),
                             r["n_missing"])
           for r in normalise_requests(raw).collect()}
    assert got == want
