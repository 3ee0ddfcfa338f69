"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from dunning.plans import audience, positions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audience_plan_stays_in_the_jvm_without_pair_products(spark, sf_dir):
    plan = plan_text(audience.build_audience_from_dir(spark, sf_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan
    # Per-customer choices are aggregations, not windows over a customer's rows.
    assert "Window [" not in plan


def test_snapshot_filter_reaches_the_scan_and_columns_are_pruned(spark, sf_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(positions.overdue_population(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(snapshot,20260109)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "loaded_at" not in read_schema and "product_code" not in read_schema
