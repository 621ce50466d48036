"""Queries that run the operators with their production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, transform

from cardsift.llm import bpe
from cardsift.llm.embedding_dedup import find_near_duplicate_vectors
from cardsift.llm.exact_dedup import exact_duplicate_groups
from cardsift.llm.html_extraction import extract_main_text, fit_extractor
from cardsift.llm.identifiers import KINDS
from cardsift.llm.lexical_search import Bm25, search
from cardsift.llm.licenses import scan_licenses
from cardsift.llm.mixing import MixingConfig, build_mixing_plan
from cardsift.llm.neighbours import nearest_neighbours
from cardsift.llm.sanitisation import sanitise
from cardsift.llm.secret_scan import PLAIN_RULES, find_secrets
from cardsift.llm.simhash import BlockingScheme, near_duplicate_groups
from cardsift.llm.texts import format_spans
from cardsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

MIX_CONFIG = MixingConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SHINGLE_WORDS = 4
SIMHASH_BLOCKING = BlockingScheme(max_distance=4)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98, and flag the one to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document for a mix of 150% of the corpus with source weights 5, 2, 1, ..."""
    return build_mixing_plan(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on the pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _span_summary_columns(spans: Column, kinds: Iterable[str]) -> list[Column]:
    """Return columns with a span count for each of ``kinds``, a digest of those spans, and the list of all spans."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets. The digest covers the kinds that have no checksum."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *_span_summary_columns(col("secrets"), [rule.kind for rule in PLAIN_RULES]),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's personal data (PII). The digest covers the direct identifiers."""
    sanitised = sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sanitised.select(
        "doc_id", *_span_summary_columns(col("personal_data"), KINDS)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHashes of 4-word shingles differ in at most 4 bits."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_BLOCKING
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching spans as ``license:start:end``."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    spans = transform("matches", lambda match: match.withField("kind", match.license))
    return scanned.select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        format_spans(spans).alias("spans"),
    )


def token_report(documents: DataFrame, keep_ids: bool) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the token ids and decoded bytes, and the ids if ``keep_ids``."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)

    def build_report(ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        offsets = ids.offsets.to_pylist()
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(values[start:end]).hexdigest()
                for start, end in zip(offsets, offsets[1:])
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_py()).hexdigest()
                for text in vocabulary.decode(ids)
            ],
        }
        return pa.record_batch(
            columns | ({"token_ids": ids} if keep_ids else {})
        ).to_struct_array()

    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )
    reports = bpe.map_token_ids(build_report, schema, documents["text"], vocabulary)
    return documents.select("doc_id", reports.alias("report")).select(
        "doc_id", "report.*"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests for verifying the encode/decode round trip."""
    return token_report(read_table(spark, data_dir, "documents"), keep_ids=False)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train on the documents' labels, holding out a deterministic 25% split for evaluation."""
    return fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_toxicity_model(spark, documents, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 with k1 = 2 and b = 0.5."""
    items, documents = (
        read_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return search(items, documents, k=50, formula=Bm25(k1_tenths=20, b_percent=50))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after ASCII case folding, and keep the one with the largest id."""
    return exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
