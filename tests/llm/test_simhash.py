import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardsift.llm import queries
from cardsift.llm.components import connected_components
from cardsift.llm.simhash import (
    BlockingScheme,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    collect_multiset,
    get_physical_plan,
    read_rows,
    find_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in find_connected_components(fingerprints, edges).items()
    )


def test_groups_match_brute_force_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    )
    assert collect_multiset(queries.simhash_groups(spark, data_dir)) == expected
    assert any(doc_id != group_id for doc_id, _, group_id in expected)


def test_handles_edge_case_texts(make_documents):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE two",
        "one\x0btwo",
        "É é a b c",
        "a b c d e",
        "very long text " * 30_000,
    ]
    rows = list(enumerate(texts))
    assert collect_multiset(
        near_duplicate_groups(make_documents(rows + rows[3:4]))
    ) == reference_duplicate_groups(rows) + reference_duplicate_groups(rows[3:4])


@pytest.mark.parametrize(
    "ring",
    [
        BlockingScheme(0),
        BlockingScheme(1),
        BlockingScheme(4),
        BlockingScheme(4, key_parts=5),
        BlockingScheme(9),
    ],
)
def test_blocking_finds_exactly_the_pairs_within_max_distance(ring):
    rng = random.Random(3)
    xor_masks = [
        sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(0, ring.max_distance + 3))
        )
        for _ in range(20_000)
    ]
    differences = np.array(xor_masks, np.uint64)
    matches = set()
    for start, key_mask in ring.keys():
        candidates = np.flatnonzero(differences & np.uint64(key_mask) == 0)
        matches.update(
            candidates[
                ring.near(differences[candidates], np.full(len(candidates), start))
            ].tolist()
        )
    assert matches == {
        i for i, mask in enumerate(xor_masks) if mask.bit_count() <= ring.max_distance
    }


def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(4)
    nodes = list(
        {
            sum(1 << bit for bit in rng.sample(range(26), rng.randint(0, 7)))
            for _ in range(700)
        }
    )
    pairs = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 4]
    edges_df = (
        build_fingerprint_edges(
            spark.createDataFrame(zip(nodes), "node long"),
            BlockingScheme(),
            block_rows=200,
        )
        .distinct()
        .cache()
    )
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        {n for pair in pairs for n in pair}, pairs
    )
    assert edges_df.count() < len(pairs) / 3


def test_deduplication_keeps_one_row_per_group(make_documents):
    text = " ".join(f"word{i}" for i in range(2000))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
        (None, "all alone here"),
    ]
    documents = make_documents(rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert not re.search(
        r"Exchange[^\n]*\n[^\n]*partial_first", get_physical_plan(deduplicated_df)
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        make_documents([rows[1], rows[4], rows[6]])
    )
    assert drop_near_duplicates(documents.limit(0)).columns == documents.columns
    assert near_duplicate_groups(documents.limit(0)).count() == 0
