import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardsift.llm import bpe, queries
from tests.llm.support import collect_multiset, get_physical_plan, read_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(vocabulary, texts, shard_chars=10**6):
    return [
        ids
        for shard in bpe.encode_texts(vocabulary, texts, shard_chars)
        for ids in shard.to_pylist()
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary)


def test_token_digests_match_tiktoken_and_round_trip(spark, tables, library):
    expected = set()
    for row in read_rows(tables.folder, "documents"):
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    actual_df = queries.token_digests(spark, tables.folder)
    assert set(
        collect_multiset(actual_df)
    ) == expected and "Exchange" not in get_physical_plan(actual_df)


@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        st.text(
            st.characters(codec="utf-8", max_codepoint=0x52F)
            | st.sampled_from("aa  \n's日😀 　")
        )
    )
)
def test_sharded_encoding_matches_tiktoken_on_arbitrary_text(
    vocabulary, library, texts
):
    assert encode(vocabulary, texts, shard_chars=300) == list(
        map(library.encode_ordinary, texts)
    )


def test_shard_with_many_texts_yields_multiple_batches_in_order(vocabulary, library):
    texts = [f"text {i}" * (i % 3) for i in range(1000)]
    batches = [
        batch.to_pylist()
        for batch in bpe.encode_texts(vocabulary, texts, bpe.SHARD_CHARS)
    ]
    assert len(batches) > 1 and sum(batches, []) == list(
        map(library.encode_ordinary, texts)
    )


def test_long_runs_and_special_token_strings_match_tiktoken(vocabulary, library):
    texts = [
        "a" * 5001,
        " " * 3000 + "x",
        "ab" * 2000,
        "=" * 4097,
        "<|endoftext|>",
        "a\x1c\x1d b\x85\x85c",
        "",
        "9" * 999,
    ]
    assert encode(vocabulary, texts) == list(map(library.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_tiktoken_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    random_vocab = bpe.Vocabulary(
        BYTE_RANKS | {token: 300 + 2 * rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(300)]
    assert encode(random_vocab, texts) == list(
        map(build_tiktoken_encoding(random_vocab).encode_ordinary, texts)
    )


def test_edge_case_rows_round_trip(spark, make_documents, vocabulary):
    documents = make_documents(
        [
            (1, None),
            (2, ""),
            (None, "långer text " * 100_000),
            (4, "twice"),
            (4, "twice"),
        ]
    )
    encoded_df = bpe.encode(
        documents.withColumn("token_ids", documents.key), vocabulary, shard_chars=1000
    )
    rows = encoded_df.withColumn(
        "back", bpe.decode_tokens(col("token_ids"), vocabulary)
    ).collect()
    assert [bytes(row.back).decode() for row in rows] == [
        row.text or "" for row in documents.collect()
    ]
    assert bpe.encode(documents.limit(0), vocabulary).count() == 0
    ids_df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([10**6],), ([64],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row[0]
        for row in ids_df.select(bpe.decode_tokens(col("ids"), vocabulary)).collect()
    ] == [None] * 4 + [b"a"]
