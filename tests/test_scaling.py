"""Test the physical plan properties that determine scalability on very large or skewed data."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    nullif,
    repeat,
    size,
    spark_partition_id,
    when,
)

from tests.builders import (
    BASE_TIMESTAMP,
    ONTARIO_FOOD,
    make_tool_call,
    make_exchange,
    month,
    table,
    collect_sorted_tuples,
)
from tillcast.operators import accuracy, answers, messages, sessions
from tillcast.operators.features import build_features
from tillcast.operators.relational import (
    join_by_category,
    lookup_join,
    salted_join,
    with_global_row_number,
)
from tillcast.operators.signals import widen
from tillcast.queries import assistant, forecasts, models, monitoring, panel, signals
from tillcast.queries.dataset import Dataset
from tillcast.session import changed_settings
from tillcast.sources import schemas
from tillcast.sources.scratch import materialize


def get_query_plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def plans_of(spark, small_data, capsys, monkeypatch):
    """Return a function that runs a query and captures the plans of its result and materialized intermediates."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: captured_dfs.append(df) or original_to_arrow(df)
    )

    def capture_plans(query):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with changed_settings(spark, conf):
            result_df = query(spark, small_data)
            return "".join(
                get_query_plan(df, capsys) for df in (*captured_dfs, result_df)
            )

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_next_month,
        forecasts.recursive_forecast,
        monitoring.band_coverage,
        monitoring.replay_monthly_forecasts,
        assistant.answer_freshness_requests,
        panel.time_holdout_split,
        signals.enrichment_audit,
        assistant.compare_to_baseline,
    ],
)
def test_landing_data_is_scanned_once_without_python_udfs_or_cross_joins(
    plans_of, query
):
    plan = plans_of(query)
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoop", plan)
    assert len(re.findall(r"FileScan parquet \[[^]]*pulled_at", plan)) == 1


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (panel.remap_legacy_codes, r"In\(naics_code.*In\(geo"),
        (panel.incremental_gold_update, r"In\(naics_code.*In\(geo"),
        (panel.preview_series_start, r"EqualTo\(naics_code,445.*EqualTo\(geo,Ontario"),
    ],
)
def test_queries_use_predicate_pushdown_and_partial_aggregation(
    plans_of, query, pushed
):
    plan = plans_of(query)
    scans = [line for line in plan.splitlines() if "_landing.parquet" in line]
    assert scans and all(
        re.search(f"PushedFilters: .*{pushed}", scan) for scan in scans
    )
    assert "source_table" not in plan
    assert "partial_max" in plan


def test_national_signals_are_aggregated_before_explode(plans_of):
    plan = plans_of(signals.pivot_signals)
    assert "HashAggregate" in plan[plan.index("Generate explode") :]


def test_long_session_histories_are_distributed_across_partitions(spark):
    exchanges_df = table(
        spark,
        schemas.EXCHANGE,
        [make_exchange(i, "why", minute=i) for i in range(2000)],
    )
    histories_df = sessions.build_histories(
        messages.apply_guardrail(messages.extract_texts(exchanges_df)), per_task=25
    )
    rows = histories_df.select(
        "exchange_id", size("history"), spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == [(i, 2 * i) for i in range(2000)]
    assert max(Counter(row[2] for row in rows).values()) < 2000 / 4


def test_full_accuracy_history_is_distributed_across_partitions(spark):
    runs = [
        {"run_id": str(i), "start_time": BASE_TIMESTAMP, "metrics": {"mape": 0.1}}
        for i in range(4000)
    ]
    request = make_tool_call(
        "a", "get_accuracy_history", '{"category": "445", "months": 1000000}'
    )
    inputs = (schemas.TOOL_CALL, [request]), (schemas.RUN, runs), (schemas.ACCURACY, [])
    responses_df = answers.build_accuracy_responses(
        *(table(spark, *table_args) for table_args in inputs), block=50
    )
    rows = responses_df.select("position", spark_partition_id()).collect()
    assert sorted(row[0] for row in rows) == list(range(1, 4001))
    assert max(Counter(row[1] for row in rows).values()) < 4000 / 4


def test_build_features_uses_one_shuffle_and_one_window(spark, small_data, capsys):
    plan = get_query_plan(
        build_features(materialize(Dataset(spark, small_data).silver_retail)), capsys
    )
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)


def test_model_scoring_is_excluded_from_whole_stage_codegen(spark, small_data, capsys):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_query_plan(models.score_feature_rows(spark, small_data), capsys)
    scoring_node, child_node = plan.splitlines()[1:3]
    assert scoring_node.startswith("Project") and "AS predicted_value" in scoring_node
    assert child_node.startswith("+- *(")


def test_from_json_and_lower_are_evaluated_once_per_row(
    spark, small_data, capsys, plans_of
):
    assert (
        get_query_plan(assistant.compare_to_baseline(spark, small_data), capsys).count(
            "from_json"
        )
        == 1
    )
    assert "from_json" not in get_query_plan(
        assistant.latest_row_lookup(spark, small_data), capsys
    ), "requests are stored"
    assert plans_of(assistant.session_history).count("lower(") == 1


def test_salted_join_distributes_hot_key_without_adaptive_execution(spark):
    skewed_key = when(col("id") % 3 > 0, col("id")).when(col("id") > 0, 0)
    skewed_df = spark.range(60_000).withColumn("key", skewed_key)
    lookup_df = spark.range(50_000).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
    }
    with changed_settings(spark, conf):
        rows = (
            salted_join(skewed_df, lookup_df, ["key"], ["id"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < 1.5 * 60_000 / 30
    assert sorted(row.id for row in rows) == list(range(60_000))
    assert all(
        row.fact == (-row.key if row.key in range(50_000) else None) for row in rows
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "salt")]
)
def test_lookup_join_broadcasts_only_below_size_limit(spark, capsys, limit, strategy):
    df = spark.range(6).withColumn("key", nullif(col("id"), lit(0)) % 3)
    lookup_df = spark.range(2).select(
        col("id").alias("key"), repeat(lit("x"), 100).alias("fact")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], limit)
        assert (
            re.findall("BroadcastHashJoin|salt", get_query_plan(joined_df, capsys))[0]
            == strategy
        )
    assert [
        bool(fact) for _, fact in collect_sorted_tuples(joined_df, "id", "fact")
    ] == [False, True, False, True, True, False]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (100, "salt")]
)
def test_join_by_category_matches_any_category_and_broadcasts_only_below_size_limit(
    spark, capsys, limit, strategy
):
    lookup_df = spark.range(3000).select(
        (col("id") % 1000).cast("string").alias("naics_code"), col("id").alias("fact")
    )
    df = spark.range(445, 1500, 500).select(
        col("id").cast("string").alias("naics_code")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_by_category(df, lookup_df, limit)
        assert (
            re.findall("BroadcastHashJoin|salt", get_query_plan(joined_df, capsys))[0]
            == strategy
        )
    assert collect_sorted_tuples(joined_df, "naics_code", "fact") == [
        ("1445", None),
        ("445", 2445),
        ("945", 2945),
    ]


def test_unlisted_category_keeps_its_measured_mape(spark):
    categories_df = table(
        spark, {"naics_code": "string"}, [{"naics_code": "441"}, {"naics_code": "442"}]
    )
    accuracy_df = table(spark, schemas.ACCURACY, [{"naics_code": "441", "mape": 0.5}])
    assert collect_sorted_tuples(
        accuracy.with_category_error(categories_df, accuracy_df), "naics_code", "mape"
    ) == [("441", 0.5), ("442", 0.0468)]


@pytest.mark.parametrize("count", [0, 1000])
def test_global_row_numbers_are_consecutive_across_partitions(spark, count):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(
            spark.range(count).withColumn("tied", col("id") % 2),
            desc("tied"),
            asc("id"),
        )
    expected_ids = sorted(range(count), key=lambda i: (-(i % 2), i))
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(expected_ids, start=1)
    )
    assert count == 0 or len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize(
    "query", [signals.enrichment_audit, signals.signal_null_profile]
)
def test_signals_are_not_broadcast_even_when_files_are_small(plans_of, query):
    assert "BroadcastExchange" not in plans_of(query)


def test_signal_pivot_uses_one_shuffle_and_scales_partitions_with_row_count(
    spark, capsys
):
    rows = [
        {**ONTARIO_FOOD, "ref_date": month(n), "signal_name": "cpi", "signal_value": n}
        for n in range(2000)
    ]
    wide_df = widen(table(spark, schemas.SIGNAL, rows), rows_per_task=50)
    assert get_query_plan(wide_df, capsys).count("Exchange") == 1
    result_rows = wide_df.select("cpi", spark_partition_id()).collect()
    assert sorted(row[0] for row in result_rows) == list(range(2000))
    assert max(Counter(row[1] for row in result_rows).values()) < 100
