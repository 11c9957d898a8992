"""Tests that hot keys are spread across tasks and lookups avoid scanning the full history."""

import pytest
from pyspark.sql import functions as F

from seedsift.operators.encoding import LabelEncoding
from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import local_frame
from seedsift.sources.merge_table import IDS_PER_RUN, MergeTable
from seedsift.streaming.batches import deduplicate_batch


@pytest.fixture
def plain_shuffles(spark, no_broadcasts):
    """Disable AQE and broadcast joins so Spark cannot mitigate join skew automatically."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", True)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    counts_df = df.filter("key IS NULL OR key < 2000").groupBy("key").count()
    salted_df = join_skewed_groups(df, counts_df, "key", "count", "id", how)
    assert set(salted_df.collect()) == set(df.join(counts_df, "key", how).collect())
    assert salted_df.count() == salted_df.select("id").distinct().count()


def test_skewed_class_is_spread_across_partitions_without_broadcast(
    spark, plain_shuffles
):
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 'HOT', string(id)) AS class_label"
    )
    encoded_df = (
        LabelEncoding.fit(df).encode(df).withColumn("part", F.spark_partition_id())
    )
    hot_key_counts = (
        encoded_df.filter("class_label = 'HOT'")
        .groupBy("part", "class_index")
        .count()
        .collect()
    )
    assert {row.class_index for row in hot_key_counts} == {6000}
    assert (
        sum(row["count"] for row in hot_key_counts)
        == 3000
        > 2 * max(row["count"] for row in hot_key_counts)
    )


def test_late_duplicate_lookup_reads_only_matching_buckets(spark, tmp_path):
    seen_ids = MergeTable(spark, str(tmp_path), "id bigint", bucket_by="id")
    seen_ids.merge(spark.range(0, 10 * IDS_PER_RUN, IDS_PER_RUN // 2))
    batch_df = local_frame(
        spark, [(0,), (9 * IDS_PER_RUN,), (9 * IDS_PER_RUN + 1,)], "id bigint"
    )
    assert {
        path.split("/")[-2] for path in seen_ids.read_for(batch_df).inputFiles()
    } == {"bucket=0", "bucket=9"}
    assert deduplicate_batch(batch_df, seen_ids).collect() == [(9 * IDS_PER_RUN + 1,)]
    assert seen_ids.read().columns == ["id"] and seen_ids.read().count() == 20
