"""Check the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from returnrisk.cli import JOBS
from returnrisk.operators import joins
from returnrisk.operators.history import compute_return_history
from returnrisk.operators.returns import (
    get_customer_returns,
    attach_purchase_time,
    get_purchase_times,
)
from returnrisk.plans import evaluation, history, investigations
from returnrisk.plans.features import derive_features
from returnrisk.scratch import materialize
from returnrisk.session import temporary_settings
from returnrisk.sources.tables import as_source, load_table
from returnrisk.sources.uploads import parse_uploads
from tests.support import executed_plan

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|Python|InPandas"
)
JOINING_JOBS = [
    *(
        job
        for job in JOBS.values()
        if job.__module__ in (history.__name__, investigations.__name__)
    ),
    evaluation.best_threshold_by_retailer,
]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_feature_pipeline_stays_distributed_and_in_the_jvm(
    spark, awkward_tables, both_group_sizes, stored_plans
):
    materialize(derive_features(as_source(spark, awkward_tables)).table)
    assert len(stored_plans) >= 2 and not UNSCALABLE_OPERATORS.search(
        "".join(stored_plans)
    )


def test_uploads_are_parsed_in_the_jvm(spark, sample_tables):
    plan = executed_plan(
        parse_uploads(as_source(spark, sample_tables).read("upload_files"))
    )
    assert not UNSCALABLE_OPERATORS.search(plan)


def test_history_windows_share_one_shuffle_and_use_expanding_frames(
    spark, awkward_tables
):
    tables = as_source(spark, awkward_tables)
    plan = executed_plan(
        compute_return_history(get_customer_returns(tables.lines(), tables.links()))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert set(re.findall(r"windowframe\(\w+, (\w+)", plan)) == {"unboundedpreceding"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        returns_plan = executed_plan(history.classify_returns(spark, sample_tables))
        source = as_source(spark, sample_tables)
        load_plan = executed_plan(
            load_table(source, "return_fraud", ["amount"], "feature_rows")
        )
    assert "EqualTo(sale,N)" in returns_plan and "EqualTo(sale,Y)" in returns_plan
    assert "amount" not in returns_plan and "loaded_at" not in returns_plan
    assert "ReadSchema: struct<amount:double,return_fraud:int>" in load_plan


def test_top_n_jobs_apply_group_limit_before_shuffle(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(
        "returnrisk.operators.investigations.materialize", lambda df: df
    )
    for job in (investigations.top_risk_returns, investigations.most_returned_items):
        assert re.search(
            r"WindowGroupLimit .* Partial", executed_plan(job(spark, sample_tables))
        )


def test_bloom_filter_keeps_all_matches_and_shuffles_only_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1 << 10)
    source_df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 80)
    filtered_df = joins.bloom_filter_by_keys(source_df, keys_df)
    assert filtered_df.join(keys_df, "id").count() == keys_df.count()
    assert filtered_df.count() < keys_df.count() + 0.005 * source_df.count()
    assert executed_plan(filtered_df).count("Exchange hashpartitioning") == 1


def test_join_keys_match_across_integer_types(spark):
    bigint_df = spark.range(10)
    int_df = spark.range(4).selectExpr("int(id) AS id")
    assert joins.skew_safe_join(bigint_df, int_df, ["id"], "inner").count() == 4
    assert joins.bloom_filter_by_keys(bigint_df, int_df).count() == 4


@pytest.mark.parametrize("job", JOINING_JOBS, ids=lambda job: job.__name__)
def test_only_fixed_size_bloom_filter_is_broadcast(
    spark, awkward_tables, stored_plans, job
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        materialize(job(spark, awkward_tables))
    assert all(
        "_word" in join
        for join in re.findall(r"Broadcast\w*Join.*", "".join(stored_plans))
    )


def test_hot_receipt_key_triggers_adaptive_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "'A' AS retailer_id", "id AS transaction_id"
    )
    purchases_df = df.selectExpr(
        "*", "'Y' AS sale", "localtimestamp() AS transaction_time"
    )
    skewed_receipt_id = F.expr("if(transaction_id % 3 = 0, 0, transaction_id)")
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, skew_join_settings):
        returns_df = df.withColumn("orig_transaction_id", skewed_receipt_id)
        assert "skew=true" in executed_plan(
            attach_purchase_time(returns_df, get_purchase_times(purchases_df))
        )
