import datetime as dt
import statistics
from collections import defaultdict

from gatehouse.operators.completion_sql import LATEST_CALLS, VALID_CALLS
from gatehouse.operators.forecast import VOLUME_WINDOW
from gatehouse.plans import forecast_jobs, gate_jobs, history_jobs
from tests.compare import duck
from tests.conftest import sf_dir


def test_volume_forecast_is_median_of_recent_loads(spark):
    data = sf_dir("sf0.01")
    rows = duck(data).execute("WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """
        SELECT job_name, table_name, batch_date, row_count FROM latest
        WHERE status = 'success' AND row_count IS NOT NULL ORDER BY batch_date DESC""").fetchall()
    series = defaultdict(list)
    for j, t, d, n in rows:
        series[(j, t)].append((d, n))
    got = {(r.job_name, r.table_name): r for r in forecast_jobs.load_volume_forecast(spark, data).collect()}
    assert set(got) == set(series)
    for key, hist in series.items():
        recent = hist[:VOLUME_WINDOW]
        r = got[key]
        assert r.next_batch_date == recent[0][0] + dt.timedelta(days=1)
        assert abs(r.forecast_rows - statistics.median(n for _, n in recent)) < 1e-6
        assert r.n_history == len(recent)


def test_volume_forecast_beats_last_value_on_held_out_loads(spark):
    """Rolling-origin backtest: each of a table's last 10 loads is forecast
    from the loads before it. The model must beat repeating the last value
    on total absolute error and on median relative error."""
    data = sf_dir("sf0.01")
    rows = duck(data).execute("WITH" + ",".join([VALID_CALLS, LATEST_CALLS]) + """
        SELECT job_name, table_name, batch_date, row_count FROM latest
        WHERE status = 'success' AND row_count IS NOT NULL ORDER BY batch_date""").fetchall()
    series = defaultdict(list)
    for j, t, d, n in rows:
        series[(j, t)].append(n)
    err_model, err_last, rel_model, rel_last = 0, 0, [], []
    for hist in series.values():
        for h in range(1, 11):
            if len(hist) - h < 2:
                break
            actual, past = hist[-h], hist[:-h]
            model, last = statistics.median(past[-VOLUME_WINDOW:]), past[-1]
            err_model += abs(model - actual)
            err_last += abs(last - actual)
            if actual > 0:
                rel_model.append(abs(model - actual) / actual)
                rel_last.append(abs(last - actual) / actual)
    assert err_model < err_last
    assert statistics.median(rel_model) < statistics.median(rel_last)


def test_completion_time_forecast_shape(spark):
    data = sf_dir("sf0.01")
    rows = forecast_jobs.completion_time_forecast(spark, data).collect()
    assert rows
    for r in rows:
        assert r.expected_at <= r.late_at
        assert r.at_risk == (r.earliest_deadline is not None and r.late_at > r.earliest_deadline)


def test_breach_scores_follow_history(spark):
    data = sf_dir("sf0.01")
    scores = forecast_jobs.breach_risk_scores(spark, data).collect()
    waiting = {(r.silver_job, r.batch_date) for r in gate_jobs.gate_decisions(spark, data).collect() if r.decision == "waiting"}
    assert {(r.silver_job, r.batch_date) for r in scores} == waiting
    attain = defaultdict(list)
    for r in history_jobs.sla_attainment(spark, data).collect():
        attain[r.silver_job].append(r)
    as_of = None
    for r in scores:
        assert 0 < r.breach_probability < 1
        assert r.n_late <= r.n_history <= len([a for a in attain[r.silver_job] if a.batch_date < r.batch_date])
        assert abs(r.breach_probability - (r.n_late + 1) / (r.n_history + 2)) < 1e-12


def test_volume_forecast_matches_reference_sql(spark):
    from gatehouse.operators.forecast_sql import LOAD_VOLUME_FORECAST_SQL
    from tests.compare import assert_same

    for folder in ("sf0.001", "odd"):
        data = sf_dir(folder)
        assert_same(forecast_jobs.load_volume_forecast(spark, data), duck(data), LOAD_VOLUME_FORECAST_SQL)


def test_breach_scores_match_reference_sql(spark):
    from gatehouse.operators.forecast_sql import BREACH_RISK_SCORES_SQL
    from tests.compare import assert_same

    for folder in ("sf0.001", "odd"):
        data = sf_dir(folder)
        assert_same(forecast_jobs.breach_risk_scores(spark, data), duck(data), BREACH_RISK_SCORES_SQL)


def test_completion_time_forecast_matches_reference_sql(spark):
    from gatehouse.operators.forecast_sql import COMPLETION_TIME_FORECAST_SQL
    from tests.compare import assert_same

    for folder in ("sf0.001", "odd"):
        data = sf_dir(folder)
        assert_same(forecast_jobs.completion_time_forecast(spark, data), duck(data), COMPLETION_TIME_FORECAST_SQL)
