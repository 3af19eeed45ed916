"""Test physical plan properties that matter at cluster scale, with automatic broadcast joins disabled."""

import re
import statistics
from types import SimpleNamespace

import pytest

from heliovane.loading.ingest import ARCHIVE_ORIGIN, BatchLoader
from heliovane.loading.payloads import decode
from heliovane.operators.keys import join_aggregates, join_salted
from heliovane.operators.proximity import as_points, pairs_within
from heliovane.plans.catalog import PLANS
from heliovane.session import get_shared_folder, stage
from heliovane.sources.inputs import Inputs
from heliovane.sources.store import WeatherStore
from tests.support import assert_matches_reference_sql, assert_same_rows, sample_folder


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_operators_above_scans(plan: str, table: str) -> list[list[str]]:
    """For each scan of the table, return the plan lines from the nearest preceding shuffle down to the scan."""
    lines = plan.splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if "FileScan" in line and table in line
    ]
    return [
        lines[max((n for n in range(i) if "Exchange" in lines[n]), default=0) : i + 1]
        for i in scan_indices
    ]


@pytest.mark.parametrize(
    "plan",
    [
        "observation_counts",
        "solar_mean",
        "wind_diurnal_profile",
        "renewable_index",
        "coverage_summary",
    ],
)
def test_readings_are_aggregated_before_any_shuffle(cluster, plan):
    stages = get_operators_above_scans(
        get_executed_plan(PLANS[plan](cluster, sample_folder("sf0.001"))),
        "weather_hourly",
    )
    assert stages and all(any("partial_" in line for line in stage) for stage in stages)


def test_mean_uses_column_pruning_and_predicate_pushdown(cluster):
    scan = get_operators_above_scans(
        get_executed_plan(PLANS["wind_mean"](cluster, sample_folder("sf0.001"))),
        "weather_hourly",
    )[0][-1]
    assert "IsNotNull(wind_speed_ms)" in scan and scan.endswith(
        "struct<location_id:bigint,wind_speed_ms:double>"
    )


def test_top_hours_pushes_down_threshold_and_avoids_global_sort(cluster):
    plan = get_executed_plan(
        PLANS["solar_top_hours"](cluster, sample_folder("sf0.001"))
    )
    assert (
        "GreaterThanOrEqual(solar_rad_wm2" in plan and "TakeOrderedAndProject" in plan
    )
    assert "rangepartitioning" not in plan


def test_payload_is_parsed_once_without_python_udfs(cluster):
    plan = get_executed_plan(
        PLANS["payload_flatten"](cluster, sample_folder("sf0.001"))
    ).partition("Initial Plan")[0]
    assert len(re.findall("from_json|JsonToStructs", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_storage_need_scans_readings_once(cluster):
    plan = get_executed_plan(
        PLANS["firming_storage_need"](cluster, sample_folder("sf0.001"))
    ).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_load_audit_scans_each_table_once(cluster):
    plan = get_executed_plan(
        PLANS["load_audit"](cluster, sample_folder("sf0.001"))
    ).partition("Initial Plan")[0]
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1
    assert any(
        "partial_" in line
        for line in get_operators_above_scans(plan, "raw_readings")[0]
    )


def test_batch_load_shuffles_response_arrays_once(cluster, tmp_path):
    inputs = Inputs(cluster, sample_folder("sf0.001"))
    loader = BatchLoader(
        WeatherStore(cluster, tmp_path).create(),
        inputs.sites,
        stage(decode(inputs.responses)),
        ARCHIVE_ORIGIN,
    )
    loader.register_locations()
    plan = loader.offered_readings()._jdf.queryExecution()
    plan = cluster._jvm.PythonSQLUtils.explainString(plan, "formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\bwind#", plan)) == 1


def test_pairs_in_dense_area_are_balanced_across_partitions(cluster):
    def make_points(id_col: str, seed: int):
        exprs = (
            f"id AS {id_col}",
            f"40 + rand({seed}) / 10 AS latitude",
            f"-105 + rand({-seed}) / 10 AS longitude",
        )
        return as_points(stage(cluster.range(3000).selectExpr(*exprs)), id_col)

    pairs_df = pairs_within(
        make_points("site", 1), make_points("location", 100), 50_000
    )
    sizes = [
        size
        for _, size in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(sizes) == 3000**2
        and len(sizes) >= 8
        and max(sizes) < 2 * statistics.median(sizes)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    lookup_df = session.range(0, 8000, 20).selectExpr("id AS key", "-id AS figure")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], salt="id", how=how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .where("count > 4000")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "plan",
    ["site_scorecard", "load_audit", "gap_interpolation", "solar_diurnal_profile"],
)
def test_results_do_not_depend_on_session_settings(spark, odd_folder, plan):
    session = spark.newSession()
    settings = {
        "shuffle.partitions": "37",
        "ansi.enabled": "false",
        "session.timeZone": "Asia/Kathmandu",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    assert_matches_reference_sql(PLANS[plan](session, odd_folder), plan, odd_folder)


def test_join_aggregates_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    assert "skew=true" in get_executed_plan(
        join_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
