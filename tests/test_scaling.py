"""Test the physical plan properties required to run at scale."""

import re
import time
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hirelake.analytics import reposts
from hirelake.catalog import discover_queries
from hirelake.functions.skills import skill_list
from hirelake.operators import rules
from hirelake.operators.dedup import deduplicate_runs
from hirelake.operators.joins import join_totals, prepare_lookup
from hirelake.plans import models
from hirelake.session import configured
from hirelake.sources.scratch import checkpoint, get_shared_folder
from hirelake.sources.tables import read_table, ensure_parallelism
from tests.support import (
    create_df,
    parametrize_input_tables,
    get_physical_plan,
    make_posting,
)


@pytest.mark.parametrize(
    ("mart", "columns"),
    [
        (models.SKILL_MART, "skills:string"),
        (models.SALARY_MART, "job_title:string,salary:string"),
    ],
)
@parametrize_input_tables("awkward")
def test_mart_uses_one_pruned_scan_and_one_shuffle(spark, folder, mart, columns):
    plan = get_physical_plan(
        models.all_models(read_table(spark, folder, "raw_jobs"))[mart]
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["extract_job_cards", "scan_csv_lake", "lake_header_drift"]
)
@parametrize_input_tables("awkward")
def test_pages_and_files_are_parsed_once(spark, folder, name):
    plan = get_physical_plan(discover_queries()[name](spark, folder))
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1


@parametrize_input_tables("awkward")
def test_filters_are_pushed_down(spark, folder):
    assert "StringStartsWith(object_key" in get_physical_plan(
        discover_queries()["scan_csv_lake"](spark, folder)
    )
    assert "GreaterThanOrEqual(run_ts" in get_physical_plan(
        discover_queries()["rising_skills"](spark, folder)
    )


@parametrize_input_tables("awkward")
def test_deduplication_uses_partial_aggregation_before_every_shuffle(spark, folder):
    lines = get_physical_plan(
        deduplicate_runs(read_table(spark, folder, "scraped_jobs"))
    ).splitlines()
    shuffle_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line
    ]
    assert shuffle_inputs and all("Aggregate" in line for line in shuffle_inputs)
    (payload_aggregate,) = (line for line in shuffle_inputs if "job_title" in line)
    assert re.search(r"key=\[run_ts#\d+, job_hash#\d+\]", payload_aggregate)


def test_join_totals_splits_skewed_partitions(spark):
    key_expr = "if(id % 3 = 0, 0, id % 500) AS key"
    df = spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, skew_conf):
        joined_df = join_totals(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_small_batch_filters_stored_table_without_shuffle(spark, store):
    store.publish("large", spark.range(1000).selectExpr("string(id) AS job_hash"))
    lookup = prepare_lookup(
        create_df(spark, "job_hash string", [("7",), ("x",)]), "job_hash"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = store.draft().read("large", only=lookup.mentioned)
        assert matched_df.collect() == [("7",)]
    assert "hashpartitioning" not in get_physical_plan(matched_df)


@parametrize_input_tables("awkward")
def test_fallbacks_use_subqueries_instead_of_constant_join_key(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", 0)
    for name in ("suggest_missing_skills", "classify_by_rules"):
        plan = get_physical_plan(discover_queries()[name](spark, folder))
        assert "Subquery" in plan and not re.search(
            r"array_insert|sequence\(0|\[0,1,2,3,4\]", plan
        )


def test_skill_list_splits_long_whitespace_in_linear_time(spark):
    skills = F.expr("concat('a', repeat(' ', 1000000 + id), 'b , c')")
    start_time = time.monotonic()
    assert spark.range(1).select(F.size(skill_list(skills))).first()[0] == 2
    assert time.monotonic() - start_time < 30


def test_mllib_works_after_publishing_table(spark, store):
    df = store.publish(
        "a", spark.range(4).selectExpr("id % 2 AS label", "array(id * 1D) AS x")
    )
    train_df = df.select("label", array_to_vector("x").alias("features"))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_join_totals_enables_skew_optimization_in_external_session(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.unset(conf_key)
    join_totals(session.range(1), session.range(1), "id")
    assert session.conf.get(conf_key) == "true"


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_large_repost_group_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(reposts, "BLOCK_SIZE", 7)
    rows = [make_posting(n, title="a b c d" + " e" * (n % 2)) for n in range(60)]
    pairs_df = reposts.find_near_duplicate_pairs(
        models.build_staging(create_df(spark, "raw_jobs", rows))
    )
    distinct_count = F.count_distinct("job_id_a", "job_id_b")
    assert pairs_df.agg(F.count("*"), distinct_count).first() == (60 * 59 // 2,) * 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
