"""Turn raw documents into training tokens: filter, deduplicate, sanitise, mix and tokenise.

Each stage takes the output of the previous stage and fits any models or statistics it needs on that data.
Each result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor never
requires recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cardsift.frames import materialize
from cardsift.llm import queries
from cardsift.llm.mixing import mix_sources
from cardsift.llm.sanitisation import sanitise
from cardsift.llm.simhash import drop_near_duplicates
from cardsift.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. English text is scored even without labels.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or dropped together.
    Extra columns pass through regardless of name, including null values. Empty input returns an empty DataFrame.
    """
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each SimHash group. This also deduplicates identical rows.

    Null and blank texts form one group, and long texts are hashed without truncation. Extra columns pass through
    regardless of name, including null values. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_BLOCKING)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, keeping all rows and updating ``n_chars`` where the text changes.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate texts count once as evidence.
    Extra columns pass through regardless of name, including null values. Empty input returns an empty DataFrame.
    """
    sanitised_df = sanitise(docs.select("text", struct("*").alias("row")))
    n_chars = when(size("personal_data") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return sanitised_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep the original id.

    Null texts count as zero words, long texts are never split, and a null source is treated as a separate source.
    Duplicate rows are sampled individually. Extra columns pass through regardless of name. Empty input returns
    an empty DataFrame.
    """
    return mix_sources(docs, queries.MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with digests of the ids and the decoded text.

    Null texts are treated as empty and have no tokens, and long texts are encoded without truncation. The only
    input column kept is ``doc_id``, which may be null, so column names cannot collide. Empty input returns an
    empty DataFrame.
    """
    return queries.token_report(docs, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns an empty DataFrame."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
