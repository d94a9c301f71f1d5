"""Tests for models and sketches: holdout accuracy, determinism and absence of data leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import time_after_noon, call, count
from tests.support import append_rows, to_sorted_rows, run_sql
from trunkline.models import answers, delivery_errors, failure_profiles
from trunkline.operators.calls.distributions import distinct_callees
from trunkline.plans import (
    call_traffic,
    call_traffic_sql,
    predictions,
    route_quality_sql,
)
from trunkline.sinks.store import Store

CUTOFF = datetime(2026, 3, 2)
JOBS = [
    predictions.call_answer_model,
    predictions.campaign_error_model,
    predictions.server_traffic_forecast,
    predictions.route_low_asr_forecast,
    predictions.route_failure_profiles,
]


@pytest.fixture
def tables(samples) -> str:
    """Return the path to sample tables large enough to measure accuracy on."""
    return str(samples / "sf0.01")


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


def test_answer_model_beats_per_route_baseline(spark, tables, output):
    baseline = run_sql(
        tables,
        """SELECT call_id, coalesce(avg(seen) OVER (PARTITION BY server, route), avg(seen) OVER ()) AS usual
           FROM (SELECT DISTINCT *, if(started_at < '2026-03-02', if(sip_code = 200, 1, 0), NULL) AS seen
                 FROM call_records)
           QUALIFY seen IS NULL""",
    ).to_pandas()
    scored = (
        predictions.call_answer_model(spark, tables, output=output)
        .toPandas()
        .merge(baseline, validate="1:1")
    )
    assert len(scored) == len(baseline) and scored.p_answered.between(0, 1).all()
    assert mean_squared_error(
        scored.p_answered, scored.was_answered
    ) < mean_squared_error(scored.usual, scored.was_answered)

    unseen_df = spark.createDataFrame(
        [("new", None, -1)], "server string, route string, device_id long"
    )
    assert 0 < answers.score(Store(spark, output), unseen_df).first().p_answered < 1


def test_error_model_beats_global_error_rate_baseline(spark, tables, output):
    baseline = run_sql(
        tables,
        """SELECT campaign_id, file_count, registered_at < '2026-02-01' AS past,
                  file_count * sum(errors) FILTER (past) OVER () / sum(file_count) FILTER (past) OVER () AS usual
           FROM campaign_history WHERE status = 'Finalizada' AND file_count > 0 AND errors IS NOT NULL
           QUALIFY NOT past""",
    ).to_pandas()
    scored = (
        predictions.campaign_error_model(spark, tables, output=output)
        .toPandas()
        .merge(baseline, validate="1:1")
    )
    assert (
        len(scored) == len(baseline)
        and scored.predicted_errors.between(0, scored.file_count).all()
    )
    assert (scored.predicted_errors - scored.errors).abs().sum() < 0.5 * (
        scored.usual - scored.errors
    ).abs().sum()

    unseen_df = spark.createDataFrame(
        [(None, "new", 1000)], "type_id long, client string, file_count int"
    )
    assert (
        0
        < delivery_errors.score(Store(spark, output), unseen_df)
        .first()
        .predicted_errors
        < 1000
    )


def test_error_model_is_robust_to_client_skew(spark, tables, data):
    history = run_sql(
        tables, "SELECT * FROM campaign_history ORDER BY campaign_id"
    ).to_pylist()
    skewed_rows = [
        row | {"client": "Hot", "type_id": 1} if index % 3 == 0 else row
        for index, row in enumerate(history)
    ]
    baseline_error = run_sql(
        append_rows(data, campaign_history=skewed_rows),
        """WITH finished AS (FROM campaign_history WHERE status = 'Finalizada' AND file_count > 0 AND errors NOT NULL)
           SELECT sum(abs(errors - file_count * (
               SELECT sum(errors) / sum(file_count) FROM finished WHERE registered_at < '2026-02-01')))
           FROM finished WHERE registered_at >= '2026-02-01'""",
    )[0][0].as_py()
    scored = predictions.campaign_error_model(spark, data).toPandas()
    assert (
        scored.predicted_errors - scored.errors
    ).abs().sum() <= 0.75 * baseline_error


def test_traffic_forecast_beats_per_server_mean(spark, tables):
    periods = run_sql(tables, route_quality_sql.PERIOD_ASR).to_pandas()
    train = periods[periods.period_start < CUTOFF]
    means = (
        train.groupby(["server", "period_start"]).total.sum().groupby("server").mean()
    )
    forecast = predictions.server_traffic_forecast(spark, tables).toPandas()
    assert len(forecast) == 72 * len(means) and (forecast.forecast_calls >= 0).all()
    model_error, baseline_error = (
        predicted - forecast.actual_calls
        for predicted in (forecast.forecast_calls, forecast.server.map(means))
    )
    assert model_error.abs().sum() < 0.2 * baseline_error.abs().sum()


def test_low_asr_forecast_beats_per_route_baseline(spark, tables):
    periods = (
        run_sql(tables, route_quality_sql.PERIOD_ASR)
        .to_pandas()
        .assign(usual=lambda df: df.asr < 5)
    )
    train = periods[periods.period_start < CUTOFF]
    low_asr_rates = train.groupby(["server", "route"], as_index=False).usual.mean()
    scored = (
        predictions.route_low_asr_forecast(spark, tables)
        .toPandas()
        .merge(low_asr_rates, how="left")
    )
    assert len(scored) == len(periods) - len(train) and scored.p_low.between(0, 1).all()
    baseline = scored.usual.fillna(train.usual.mean())
    assert mean_squared_error(scored.p_low, scored.was_low) < 0.85 * mean_squared_error(
        baseline, scored.was_low
    )


def test_low_asr_forecast_has_no_target_leakage(spark, data):
    append_rows(
        data,
        sip_counts=[
            count("A", "486" if n % 5 < 2 else "200", 9, time_after_noon(60 * n))
            for n in range(-30, 16)
        ],
    )
    before = to_sorted_rows(
        predictions.route_low_asr_forecast(spark, data),
        "period_start",
        "p_low",
        "was_low",
    )
    append_rows(data, sip_counts=[count("A", "200", 500, time_after_noon(60 * 15))])
    after = to_sorted_rows(
        predictions.route_low_asr_forecast(spark, data),
        "period_start",
        "p_low",
        "was_low",
    )
    assert [row[:2] for row in after] == [row[:2] for row in before] and after != before


def test_failure_clusters_are_compact_with_correct_centroid_distances(
    spark, tables, output
):
    failures = run_sql(
        tables,
        f"""WITH {route_quality_sql.COUNTS_CTE}
            SELECT server, route, coalesce(code, 'uncoded') AS code, calls
            FROM counts WHERE code IS DISTINCT FROM '200'""",
    ).to_pandas()
    calls = failures.pivot_table(
        "calls", ["server", "route"], "code", "sum", fill_value=0
    )
    calls = calls[calls.sum(axis=1) >= 50]
    profiles = calls.div(calls.sum(axis=1), axis=0)

    result = predictions.route_failure_profiles(spark, tables, output=output).toPandas()
    result = result.set_index(["server", "route"]).sort_index()
    assert result.failed_calls.equals(calls.sum(axis=1))
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == result.cluster_no).all()
    )
    assert np.allclose(distances.min(axis=1), result.distance, rtol=0, atol=1e-10)
    assert (result.distance**2).sum() < (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 5
    stored = Store(spark, output).read(failure_profiles.CLUSTER_PROFILES).toPandas()
    assert np.allclose(
        stored.pivot(index="cluster_no", columns="code", values="share"), centroids
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_deterministic_across_shuffle_partitioning(
    spark, awkward_tables, job
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first_run = to_sorted_rows(job(spark, awkward_tables))
    assert first_run and all(row[-1] is not None for row in first_run)
    assert to_sorted_rows(job(other_session, awkward_tables)) == first_run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_predictions(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()


def test_predictions_handle_cold_start(spark, data):
    append_rows(
        data, call_records=[call(1, CUTOFF)], sip_counts=[count("A", "486", 50, CUTOFF)]
    )
    assert 0 <= predictions.call_answer_model(spark, data).first().p_answered <= 1
    assert 0 < predictions.route_low_asr_forecast(spark, data).first().p_low < 1
    assert to_sorted_rows(predictions.route_failure_profiles(spark, data)) == [
        ("S1", "A", 50, 0, 0)
    ]


def test_distinct_callee_estimates_are_within_tolerance_at_every_level(
    spark, on_all_tables
):
    def assert_within_tolerance(tables):
        estimates = to_sorted_rows(call_traffic.cdr_distinct_callees(spark, tables))
        exact = to_sorted_rows(run_sql(tables, call_traffic_sql.EXACT_DISTINCT_CALLEES))
        for (*group, estimate), (*exact_group, exact_count) in zip(
            estimates, exact, strict=True
        ):
            assert group == exact_group and abs(estimate - exact_count) <= max(
                0.05 * exact_count, 1
            )

    on_all_tables(assert_within_tolerance)


def test_stored_sketches_merge_across_selected_days(spark, data, output):
    append_rows(
        data,
        call_records=[
            call(None, time_after_noon(1440 * (n // 30_000)), callee=str(n % 50_000))
            for n in range(90_000)
        ],
    )
    call_traffic.cdr_distinct_callees(spark, data, output=output)
    sketches_df = Store(spark, output).read(
        call_traffic.CALLEE_SKETCHES, ["2026-03-01", "2026-03-03"]
    )
    merged = distinct_callees(sketches_df).where(F.col("level") == "all").first()
    assert merged.attempts == 60_000 and merged.distinct_callees == pytest.approx(
        40_000, rel=0.05
    )


def test_late_arriving_call_updates_daily_sketch_idempotently(
    spark, data, output, tmp_path
):
    first_batch = [call(call_id, callee=str(call_id)) for call_id in range(100)]
    call_traffic.cdr_distinct_callees(
        spark, append_rows(data, call_records=first_batch), output=output
    )
    late_data = append_rows(
        str(tmp_path / "later"),
        call_records=[call(100, stored_at=time_after_noon(1440)), first_batch[0]],
    )
    for _ in range(2):
        call_traffic.cdr_distinct_callees(spark, late_data, output=output)
        stored_df = distinct_callees(
            Store(spark, output).read(call_traffic.CALLEE_SKETCHES)
        )
        assert set(to_sorted_rows(stored_df, "attempts", "distinct_callees")) == {
            (101, 101)
        }
