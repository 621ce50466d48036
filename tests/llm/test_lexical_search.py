import math
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries
from cardsift.llm.lexical_search import Bm25, search
from cardsift.llm.queries_sql import BENCHMARK_MATCHES_SQL
from cardsift.llm.term_sharing import SharingGraph
from tests.llm.support import collect_multiset
from tests.support import assert_same_table


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_bm25_search(query_rows, doc_rows, k, k1, b):
    documents = [
        (doc_id, terms) for doc_id, text in doc_rows if (terms := count_terms(text))
    ]
    n_docs = len(documents)
    total_terms = sum(terms.total() for _, terms in documents)
    doc_freq = Counter(term for _, terms in documents for term in terms)

    def score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms
        )

    results = Counter()
    for query_id, text in query_rows:
        scores = [
            (doc_id, score(count_terms(text), terms)) for doc_id, terms in documents
        ]
        ranked = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[
            :k
        ]
        results.update(
            (query_id, rank, *hit) for rank, hit in enumerate(ranked, 1) if hit[1] > 0
        )
    return results


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.integers(0, 40)), min_size=1, max_size=12))
def test_sharing_graph_scores_each_query_on_exactly_its_terms(term_sets):
    graph = SharingGraph.mine(term_sets)
    term_indices = np.arange(len(graph.terms))
    scores = graph.scores(
        term_indices, term_indices * 0, 1 << np.array(graph.terms, np.int64), 1
    )
    assert scores[:, 0].tolist() == [
        sum(1 << term for term in terms) for terms in term_sets
    ]


def test_sharing_graph_sums_shared_terms_once():
    shared_terms = list(range(8))
    graph = SharingGraph.mine(
        [[*shared_terms, 100 + i] for i in range(30)]
        + [[term] for term in shared_terms]
    )
    assert len(graph.unions) == 7 and {len(nodes) for nodes in graph.inputs[:30]} == {2}


def test_query_matches_reference_sql(spark, tables):
    assert_same_table(
        queries.benchmark_matches(spark, tables.folder),
        tables.query(BENCHMARK_MATCHES_SQL),
    )


def test_ranking_matches_reference_with_small_blocks_and_ties(make_documents):
    rng = random.Random(1)

    def make_random_text(word_limit):
        return " ".join(
            f"W{int(rng.paretovariate(0.6)) % 60}"
            for _ in range(rng.randrange(word_limit))
        )

    texts = [make_random_text(25) for _ in range(200)]
    doc_rows = list(zip(rng.sample(range(1000), 400), texts + texts[:4] * 50))
    query_rows = [(query_id, make_random_text(10)) for query_id in range(30)]
    actual_df = search(
        make_documents(query_rows),
        make_documents(doc_rows),
        7,
        block_terms=600,
        query_id_column="doc_id",
    )
    assert collect_multiset(actual_df) == reference_bm25_search(
        query_rows, doc_rows, 7, 12, 75
    )


def test_handles_edge_case_rows(make_documents):
    doc_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "tide " * 300_000 + "Éa"),
        (5, "éa_B"),
        (5, "éa_B"),
        (None, "b éa"),
    ]
    query_rows = [
        (1, None),
        (2, "..."),
        (3, "ÉA ÉA"),
        (None, "b"),
        (5, "éa tide"),
        (5, "éa tide"),
        (6, "unknown"),
    ]
    documents = make_documents(doc_rows)
    queries_df = make_documents(query_rows).withColumnRenamed("doc_id", "item_id")
    assert collect_multiset(
        search(queries_df, documents, 3, Bm25(20, 50))
    ) == reference_bm25_search(query_rows, doc_rows, 3, 20, 50)
    assert (
        search(queries_df.limit(0), documents, 3).count()
        == search(queries_df, documents.limit(0), 3).count()
        == 0
    )
