import random

import pytest

from gatehouse.operators import history, sequences
from gatehouse.operators.sequences import with_previous, with_running
from tests import test_history


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "hot"]:
        n = 400 if g == "hot" else 15
        positions = sorted(rng.sample(range(-50, 5000), n))
        rows += [(g, p, rng.randint(-3, 3)) for p in positions]
    return rows, spark.createDataFrame(rows, "g string, pos long, v int")


@pytest.mark.parametrize("width", [1, 7, 100, 10_000, None])
def test_previous_and_running_match_a_scan(spark, series, width):
    rows, df = series
    prev = {(r.g, r.pos): r.prev_v for r in with_previous(df, ["g"], ["pos"], ["v"], width).collect()}
    total = {(r.g, r.pos): r.t for r in with_running(df, ["g"], ["pos"], "v", "t", width).collect()}
    top = {(r.g, r.pos): r.m for r in with_running(df, ["g"], ["pos"], "v", "m", width, how="max", inclusive=False).collect()}
    for g in ["a", "b", "hot"]:
        last, acc, best = None, 0, None
        for _, p, v in [r for r in rows if r[0] == g]:
            assert prev[(g, p)] == last
            assert top[(g, p)] == best
            acc += v
            assert total[(g, p)] == acc
            last, best = v, v if best is None else max(best, v)


def test_history_with_tiny_ranges(spark, monkeypatch):
    monkeypatch.setattr(sequences, "LARGE_GROUP", 0)
    monkeypatch.setattr(history, "SEQ_RANGE", 5)
    monkeypatch.setattr(history, "TIME_RANGE", 600 * 1_000_000)
    test_history.test_sla_attainment_matches_replay(spark, "sf0.001")
    test_history.test_gate_history_replay_matches_hourly_replay(spark, "sf0.001")
