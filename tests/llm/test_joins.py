from pyspark.sql.functions import expr, spark_partition_id

from cardsift.llm.joins import join_lookup
from tests.llm.support import collect_multiset


def test_join_lookup_spreads_skewed_key_across_partitions_and_matches_plain_join(
    spark, many_partitions
):
    skewed_df = spark.range(0, 9000, 1, 16).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 100)")
    )
    lookup_df = skewed_df.filter("key < 90").groupBy("key").count()
    joined_df = join_lookup(skewed_df, lookup_df.hint("merge"), "key", "count", "left")
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 0
            }
        )
        > 3
    )
