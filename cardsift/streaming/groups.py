"""Consumer groups whose committed offsets show a job's progress, even while the job is stopped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsift.functions.times import utc_timestamp
from cardsift.operators.delivery import COMMIT_SCHEMA
from cardsift.schema import TRANSACTIONS_TOPIC
from cardsift.sources.tables import MicroBatch, BatchTable


@dataclass(frozen=True)
class ReaderGroup:
    """A job's committed offsets for one topic, stored under ``<location>/<name>``.

    Jobs resume from their own checkpoints; these offsets are for lag reports and replacement consumers.
    """

    name: str
    location: str
    topic_name: str = TRANSACTIONS_TOPIC

    def commits(self, spark: SparkSession) -> DataFrame:
        """Return the highest committed offset for each partition the job has consumed."""
        by_partition = (
            self._table(spark)
            .read()
            .groupBy("group_name", "topic_name", "partition_no")
        )
        return by_partition.agg(
            F.max("next_offset").alias("next_offset"),
            F.max("committed_at").alias("committed_at"),
        )

    def record(self, messages_df: DataFrame, batch: MicroBatch) -> None:
        """Commit the next offset for each partition in the batch. Call only after its output is written."""
        next_offsets_df = messages_df.groupBy("partition_no").agg(
            (F.max("offset_no") + 1).alias("next_offset")
        )
        commits_df = next_offsets_df.select(
            lit(self.name).alias("group_name"),
            lit(self.topic_name).alias("topic_name"),
            "*",
            utc_timestamp("current_timestamp()").alias("committed_at"),
        )
        self._table(messages_df.sparkSession).append(
            commits_df.coalesce(1), batch, once=False
        )

    def _table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.location}/{self.name}", COMMIT_SCHEMA)
