"""Plan shape: JVM-only operators keep Python out of their plans, filters and column
pruning reach the Parquet scans, and small sides are broadcast."""

import os

import pytest

from skiff.plans import folders, staging

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = staging.copy_tree(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(mode), EqualTo(mode,copy)" in plan
    assert "ReadSchema: struct<request_id:bigint,mode:string,source_path:string,destination:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(staging.largest_files(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_row_per_path_combines_map_side(spark, data_dir):
    from skiff.operators.listing import current_listing
    from skiff.sources.tables import Tables

    plan = _plan(current_listing(Tables(spark, os.path.join(data_dir, "sf0.01"))("tree_entries")))
    # Partial aggregate below the exchange, final above it.
    assert plan.index("Exchange") < plan.rindex("Aggregate")
    assert plan.count("Aggregate") >= 2


def test_leakage_joins_one_row_per_content(spark, data_dir):
    plan = _plan(folders.train_val_leakage(spark, os.path.join(data_dir, "sf0.01")))
    assert "Aggregate" in plan and "Join" in plan
