"""Batch top-k document retrieval using BM25 with integer scores.

The corpus is scanned once to build postings for the terms that appear in any query. Queries are then processed in
blocks of bounded size, and their shared term sets are mined into a graph (see ``term_sharing``). Each task fills
one accumulator per node and document, combines them along the graph, and keeps its local top k for each query.
Only those are shuffled, so a term that occurs in every document causes no skew.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsift.frames import materialize, merge_salt, union_all
from cardsift.llm.hash_filter import HashFilter
from cardsift.llm.ordering import with_exclusive_prefix_sum
from cardsift.llm.term_sharing import SharingGraph
from cardsift.llm.texts import utf8

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_TEXT_BATCH_SIZE = 1_000
_ACCUMULATORS_PER_BATCH = 2_000_000
# Fixed overhead added to each query's term count, which also bounds the number of short queries in a block.
_QUERY_WEIGHT = 50


@dataclass(frozen=True)
class Bm25:
    """BM25's ``k1`` in tenths and ``b`` in percent. Scores are in billionths, so sums are exact in any order."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 is not negative, and b lies between 0 and 100 percent")

    def dampings(
        self, lengths: list[int], num_documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length-normalised ``k1`` (the half-saturation term frequency), in thousandths."""
        relative_lengths = (
            self.b_percent * length * num_documents // total_length
            for length in lengths
        )
        return self.k1_tenths * (
            100 - self.b_percent + np.fromiter(relative_lengths, np.int64, len(lengths))
        )


def _build_postings(
    texts: DataFrame, term_filter: HashFilter | None = None
) -> DataFrame:
    """Return each row's ``id``, ``length`` in terms, distinct ``terms`` passing the filter, and their ``counts``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                chunk = batch.slice(start, _TEXT_BATCH_SIZE)
                lengths = []
                terms = []
                counts = []
                for text in chunk["text"]:
                    term_counts = Counter(
                        text.as_py().translate(_NORMALISATION_TABLE).split()
                    )
                    lengths.append(term_counts.total())
                    terms.append(
                        term_filter.passing_bytes(term_counts)
                        if term_filter
                        else list(term_counts)
                    )
                    counts.append(list(map(term_counts.get, terms[-1])))
                columns = pa.array(terms, pa.list_(pa.binary())), pa.array(
                    counts, pa.list_(pa.int32())
                )
                yield pa.record_batch(
                    [chunk["id"], pa.array(lengths), *columns],
                    ["id", "length", "terms", "counts"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, length long, terms array<binary>, counts array<int>"
    return texts.mapInArrow(tokenise, schema).filter("length > 0")


@dataclass(frozen=True)
class _QueryBlock:
    """The state a task needs to score one query block: the sharing graph, IDF weights and corpus statistics."""

    names: pa.Array
    graph: SharingGraph
    weights: np.ndarray
    documents: int
    total_length: int
    formula: Bm25

    def scores(self, postings: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield document ids in chunks, together with their scores for every query."""
        term_indices = pc.index_in(
            postings["terms"].flatten(), pa.array(self.graph.terms, pa.binary())
        )
        in_graph = term_indices.is_valid().to_numpy(zero_copy_only=False)
        terms = term_indices.drop_null().to_numpy()
        counts = postings["counts"].flatten().to_numpy()[in_graph].astype(np.int64)
        rows = np.repeat(np.arange(len(postings)), postings["terms"].value_lengths())[
            in_graph
        ]
        length_norms = self.formula.dampings(
            postings["length"].to_pylist(), self.documents, self.total_length
        )
        impacts = self.weights[terms] * (
            1_000_000_000 * counts // (1000 * counts + length_norms[rows])
        )
        chunk_size = max(_ACCUMULATORS_PER_BATCH // self.graph.size, 1)
        for start in range(0, len(postings), chunk_size):
            ids = postings["id"].slice(start, chunk_size)
            chunk = slice(*np.searchsorted(rows, [start, start + chunk_size]))
            yield ids, self.graph.scores(
                terms[chunk], rows[chunk] - start, impacts[chunk], len(ids)
            )

    def best(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` documents in ``batches``, pruning any below the current k-th score."""
        top_hits = []
        thresholds = np.ones(len(self.names), np.int64)
        for batch in batches if len(self.names) else ():
            for ids, scores in self.scores(batch):
                queries, rows = np.nonzero(scores >= thresholds[:, None])
                candidates = pa.table(
                    {
                        "query": queries,
                        "id": ids.take(rows),
                        "score": scores[queries, rows],
                    }
                )
                sort_keys = [
                    ("query", "ascending"),
                    ("score", "descending"),
                    ("id", "ascending"),
                ]
                ranked = pa.concat_tables([*top_hits, candidates]).sort_by(sort_keys)
                queries = ranked["query"].to_numpy()
                ranks = np.arange(len(queries)) - np.searchsorted(queries, queries) + 1
                thresholds[queries[ranks == k]] = ranked["score"].to_numpy()[ranks == k]
                top_hits = [ranked.filter(ranks <= k)]
        for table in top_hits:
            yield from table.set_column(
                0, "query", self.names.take(table["query"])
            ).to_batches()


def _top_k(hits: DataFrame, k: int, *group_columns: str) -> DataFrame:
    window = Window.partitionBy(*group_columns).orderBy(
        desc("score"), asc_nulls_last("id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def search(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    formula: Bm25 = Bm25(),
    block_terms: int = 100_000,
    query_id_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: query id, 1-based ``rank``, document id, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Terms are
    deduplicated within a query. Statistics cover the whole corpus, and the ranking is exact. Ties are broken by
    ascending id, nulls last. Each query block is sent to every task and has at most ``block_terms`` terms,
    excluding those of its last query.

    Null and empty texts have no terms: such queries return no hits, and such documents are not counted. Long texts
    are not truncated. Every row is a separate query or document, including duplicates. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_texts(df: DataFrame, key_column: str) -> DataFrame:
        return df.select(
            df[key_column].alias("id"), utf8(df[text_column]).alias("text")
        )

    query_terms = _build_postings(select_texts(queries, query_id_column)).select(
        struct(monotonically_increasing_id().alias("number"), "id").alias("query"),
        "terms",
        (size("terms") + _QUERY_WEIGHT).alias("weight"),
        lit(0).alias("all"),
    )
    query_terms = with_exclusive_prefix_sum(
        materialize(query_terms, "queries"), "all", ["query"], "weight", "before"
    )
    query_terms = materialize(
        query_terms.withColumn("block", expr(f"before DIV {int(block_terms)}")),
        "query-blocks",
    )
    vocabulary = HashFilter.of(
        query_terms.select(explode("terms").alias("term")), xxhash64("term")
    )

    postings = materialize(
        _build_postings(select_texts(documents, id_column), vocabulary), "postings"
    )
    num_documents, total_length = postings.agg(count("*"), F.sum("length")).first()
    idf = floor(1000 * ln(float(2 * num_documents + 2) / (2 * count("*") + 1))).alias(
        "weight"
    )
    weights = materialize(
        postings.select(explode("terms").alias("term")).groupBy("term").agg(idf),
        "weights",
    )
    hit_schema = StructType([query_terms.schema["query"], postings.schema["id"]]).add(
        "score", "long"
    )

    def search_block(block_id: int) -> DataFrame:
        block_queries = query_terms.filter(col("block") == block_id)
        query_table = block_queries.select("query", "terms").toArrow()
        block_weights = weights.join(
            block_queries.select(explode("terms").alias("term")), "term", "left_semi"
        ).toArrow()
        weight_by_term = dict(
            zip(block_weights["term"].to_pylist(), block_weights["weight"].to_pylist())
        )
        graph = SharingGraph.mine(
            [
                list(filter(weight_by_term.get, terms))
                for terms in query_table["terms"].to_pylist()
            ]
        )
        term_weights = np.array(
            [weight_by_term[term] for term in graph.terms], np.int64
        )
        block = _QueryBlock(
            query_table["query"].combine_chunks(),
            graph,
            term_weights,
            num_documents,
            total_length,
            formula,
        )
        hits = postings.mapInArrow(lambda batches: block.best(batches, k), hit_schema)
        return materialize(
            _top_k(hits.select("*", merge_salt()), k, "query", "lane"), "leaders"
        )

    block_ids = [
        block_id for (block_id,) in query_terms.select("block").distinct().collect()
    ] or [0]
    return _top_k(union_all(map(search_block, block_ids)), k, "query").select(
        col("query.id").alias(query_id_column),
        "rank",
        col("id").alias(id_column),
        "score",
    )
