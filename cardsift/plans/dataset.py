"""The input and output locations of a plan."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.delivery import COMMIT_SCHEMA, DELIVERY_SCHEMA
from cardsift.schema import ALERTS_TOPIC, TRANSACTION_SCHEMA, TRANSACTIONS_TOPIC
from cardsift.session import new_scratch_path
from cardsift.sources.lake import read_lake
from cardsift.sources.models import ModelCatalog, SavedModel
from cardsift.sources.storage import require
from cardsift.sources.topics import FolderTopic
from cardsift.streaming.archive import Archive
from cardsift.streaming.runtime import StreamSettings

SERVED_MODEL = "sampled"
SHADOW_MODEL = "full"


class Dataset:
    """A directory of Parquet tables, each a file or directory named ``<table>.parquet``.

    * ``tx_messages`` and ``alert_messages``: the two topics, with partition, offset, timestamp and payload;
    * ``delivery_reports`` and ``offset_commits``: the producer's delivery log and committed consumer offsets;
    * ``history_lines``: the numbered lines of the CSV history; ``card_history``: a typed export;
    * ``lake_rows``: the lake; ``lake_text_lines``: the numbered lines of a legacy text lake;
    * ``saved_models`` and ``saved_trees``: the served and shadow models.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")
        self.transactions = FolderTopic(self._table("tx_messages"))
        self.alerts = FolderTopic(self._table("alert_messages"))
        self.history_lines = self._table("history_lines")
        self.lake = self._table("lake_rows")
        self.confirmed_labels = self._table("card_history")
        self.old_lake = self._table("lake_text_lines")
        self.models = ModelCatalog(
            self._table("saved_models"), self._table("saved_trees")
        )
        self.served_model = self.models[SERVED_MODEL]

    def typed_history(self) -> DataFrame:
        """Read the typed, labelled history export, which has a unique ``row_id``."""
        path = require(self._spark, self._table("card_history"), "typed history")
        schema = f"row_id bigint, {TRANSACTION_SCHEMA}"
        return self._spark.read.schema(schema).parquet(path.location)

    def lake_rows(self) -> DataFrame:
        return read_lake(self._spark, self.lake)

    def both_topics(self) -> dict[str, DataFrame]:
        return {
            TRANSACTIONS_TOPIC: self.transactions.read(self._spark),
            ALERTS_TOPIC: self.alerts.read(self._spark),
        }

    def delivery_reports(self) -> DataFrame:
        """Read the producer's delivery log, with one row per attempt."""
        return self._spark.read.schema(DELIVERY_SCHEMA).parquet(
            self._table("delivery_reports")
        )

    def offset_commits(self) -> DataFrame:
        """Read the committed consumer offsets for both topics."""
        return self._spark.read.schema(COMMIT_SCHEMA).parquet(
            self._table("offset_commits")
        )

    def _table(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


class Workspace:
    """A new scratch directory for one plan's outputs. Its streams process all available data and then stop."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._root = new_scratch_path(spark, purpose)
        self.settings = StreamSettings(self.location("progress"), drain=True)
        self.transactions = FolderTopic(self.location(TRANSACTIONS_TOPIC))
        self.alerts = FolderTopic(self.location(ALERTS_TOPIC))
        self.archive = Archive(self.location("bucket"))
        self.model = SavedModel(self.location("model"))
        self.output = self.location("output")

    def location(self, name: str) -> str:
        return f"{self._root}/{name}"
