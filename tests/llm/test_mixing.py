import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from cardsift.llm import queries
from cardsift.llm.mixing import MixingConfig, mix_sources, build_mixing_plan
from tests.llm.support import collect_multiset, get_physical_plan, read_rows


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_mixing_plan(plan, rows):
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in rows
    }
    sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, word_counts[doc_id]) for doc_id, *_ in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate)
            and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sampled_source_sizes_are_close_to_targets(spark, tables):
    plan = queries.source_mix(spark, tables.folder)
    assert_valid_mixing_plan(
        plan.collect(),
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_rows(tables.folder, "documents")
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan))


def test_mix_of_edge_case_rows_is_independent_of_partitioning(make_documents):
    rows = [(doc_id, "same size", "hot") for doc_id in range(300)]
    rows += [
        (300, None, "empty"),
        (301, "", None),
        (302, "a b", None),
        (303, "x " * 50_000, "￿"),
        (304, "y", "😀"),
    ]
    rows += [(305, "twice", "Z"), (305, "twice", "Z"), (None, "no id", "Z")]
    documents = make_documents(rows)
    plan = build_mixing_plan(documents.coalesce(1), queries.MIX_CONFIG).collect()
    assert_valid_mixing_plan(plan, rows)
    mixed_df = mix_sources(documents.repartition(7), queries.MIX_CONFIG)
    assert mixed_df.columns == documents.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_handles_named_weights_and_empty_input(make_documents):
    documents = make_documents(
        [(doc_id, "two words", "abc"[doc_id % 3]) for doc_id in range(300)]
    )
    mixed_df = mix_sources(documents, MixingConfig({"a": 3, "b": 1}, volume=0.5))
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 112.5, "b": 37.5}, abs=1
    )
    assert not collect_multiset(
        build_mixing_plan(documents.limit(0), queries.MIX_CONFIG)
    )


def test_copy_counts_match_systematic_sampling(spark, tables):
    documents = queries.read_table(spark, tables.folder, "documents")
    scale = 10**12
    sort_keys_df = documents.select(
        "doc_id", xxhash64(lit(42), "doc_id", "source", xxhash64("text")).alias("lot")
    )
    plan = queries.source_mix(spark, tables.folder).withColumn(
        "offset", xxhash64(lit(42), "source")
    )
    running_totals = {}
    for row in sorted(
        plan.join(sort_keys_df, "doc_id").collect(), key=lambda row: (row.size, row.lot)
    ):
        prev_total = running_totals.get(row.source, row.offset % scale)
        running_totals[row.source] = prev_total + (
            round(row.target / row.source_size * scale) if row.source_size else 0
        )
        assert row.copies == running_totals[row.source] // scale - prev_total // scale
