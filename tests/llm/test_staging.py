import pytest
from pyspark.sql import functions as F

from marketlake.llm.staging import repartition_round_robin


@pytest.mark.parametrize(
    "groups, loads", [(3, [1] * 3), (16, [2] * 8), (640, [32] * 20)]
)
def test_partition_sizes_are_equal_and_bounded(spark, groups, loads):
    partitioned_df = repartition_round_robin(spark.range(groups), "id", groups)
    counts_df = (
        partitioned_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert [count for _, count in counts_df.collect()] == loads
