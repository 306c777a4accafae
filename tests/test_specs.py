import os

import pytest
from pyspark.sql import functions as F

from strata.plans import specs
from strata.sinks.lakehouse import Lakehouse


@pytest.fixture()
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")
    return read("flow_specs"), read("rule_sets"), read("silver_transforms")


def test_spec_rows_per_layer(spark, tables):
    flows, rules, transforms = tables
    bronze, silver = specs.build_specs(flows, rules, transforms, env="prod")
    assert bronze.count() == flows.count()
    assert silver.count() == flows.where(F.col("silver_table").isNotNull()).count()
    counts = {r.rule_set: r.n for r in rules.groupBy("rule_set").agg(F.count(F.lit(1)).alias("n")).collect()}
    for row in bronze.collect():
        assert row.rule_count == counts.get(row.rule_set, 0)
        assert row.select_exp is None and row.where_clause is None
    for row in silver.collect():
        assert row.rule_count == counts.get(row.rule_set, 0)
        expected = [r.expression for r in transforms.where(
            (F.col("target_table") == row.transform) & (F.col("kind") == "select")).orderBy("position").collect()]
        assert row.select_exp == expected
        assert isinstance(row.where_clause, list)


def test_unknown_rule_set_fails(spark, tables):
    flows, rules, transforms = tables
    broken = flows.withColumn("bronze_rule_set", F.lit("no_such_rules"))
    with pytest.raises(KeyError, match="no_such_rules"):
        specs.build_specs(broken, rules, transforms)


def test_append_replaces_flow_ids_and_keeps_others(spark, tables, scratch):
    flows, rules, transforms = tables
    lake = Lakehouse(spark, scratch, catalog="spec")
    groups = [r.data_flow_group for r in flows.select("data_flow_group").distinct().collect()]
    first, second = sorted(groups)[0], sorted(groups)[-1]
    specs.onboard(spark, lake, flows.where(F.col("data_flow_group") == first), rules, transforms)
    for _ in range(2):
        specs.onboard(spark, lake, flows.where(F.col("data_flow_group") == second), rules, transforms,
                      overwrite=False)
    summary = specs.spec_summary(lake)
    keys = summary.select("data_flow_id", "layer")
    assert keys.count() == keys.distinct().count()
    assert {r.data_flow_group for r in summary.select("data_flow_group").distinct().collect()} == {first, second}
    specs.onboard(spark, lake, flows, rules, transforms)
    assert specs.spec_summary(lake).where(F.col("layer") == "bronze").count() == flows.count()
