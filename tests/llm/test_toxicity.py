"""All abusive sentences in these tests are synthetic."""

import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from cardsift.llm import queries
from cardsift.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cardsift.llm.toxicity_grammar import THREAT_WEIGHT, ClauseScorer, build_transducers
from cardsift.llm.transducers import Transducer


@pytest.mark.parametrize(
    "text, scores",
    [
        ("what an idiot", [1]),
        ("You are such an IDIOT", [1.5]),
        ("idiot, you", [1.5]),
        ("I am an idiot", [0.2]),
        ("you are not an idiot", [0.075]),
        ("you aren’t a blorty idiot", [3 * 0.075]),
        ("not today, idiot", [1]),
        ("No, you are an idiot", [1.5]),
        ("No - you are an idiot", [1.5]),
        ("No, you are not an idiot", [0.075]),
        ("No, I will kill you", [18]),
        ("he said you are an idiot", [0.15]),
        ("I said you are an idiot", [1.5]),
        ('She wrote: "Go away. You idiot."\nIdiot!', [0.45, 1]),
        ("Not. Idiot; blort", [1, 2]),
        ("I will kill you", [18]),
        ("I will not kill you", [0.9]),
        ("you should be shot", [7.2]),
        ("we will kill the process", [0]),
        ("idiomatic and skilled, unblort", []),
    ],
)
def test_clause_scores_depend_on_context(text, scores):
    assert ClauseScorer({"idiot": 1.0, "blort*": 2.0})(text) == pytest.approx(scores)


SYMBOLS = {
    "you": "PERSON",
    "i": "SELF",
    "will": "INTENT",
    "not": "NOT",
    "said": "SAY",
    "a": "LINK",
}
SYMBOLS |= {",": "PAUSE", '"': "QUOTE", "cat": "WORD"}
WEIGHTED_SYMBOLS = {
    **{word: [(symbol, 1.0)] for word, symbol in SYMBOLS.items()},
    "idiot": [("INSULT", 2.0), ("LINK", 1.0)],
    "kill": [("HARM", THREAT_WEIGHT), ("LINK", 1.0)],
}
PARTS = build_transducers()
SCORER = ClauseScorer({"idiot": 2.0})


def enumerate_paths(transducer, symbols, initial_weight):
    """Return the output and weight of every path through the transducer for the input symbols."""
    paths = [((), initial_weight, start) for start in transducer.starts]
    for symbol in symbols:
        paths = [
            ((*output, output_symbol), path_weight * arc_weight, next_state)
            for output, path_weight, state in paths
            for output_symbol, arc_weight, next_state in transducer.arcs.get(
                (state, symbol), ()
            )
        ]
    return [
        (output, path_weight * transducer.final[state])
        for output, path_weight, state in paths
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(sorted(WEIGHTED_SYMBOLS)), max_size=9))
def test_clause_score_matches_path_sum_of_uncomposed_transducers(words):
    insult, threat, *contexts = PARTS
    paths = []
    for choice in itertools.product(*map(WEIGHTED_SYMBOLS.get, words)):
        symbols, weight = [symbol for symbol, _ in choice], math.prod(
            weight for _, weight in choice
        )
        paths += enumerate_paths(insult, symbols, weight) + enumerate_paths(
            threat, symbols, weight
        )
    for context in contexts:
        paths = [
            path
            for input_path in paths
            for path in enumerate_paths(context, *input_path)
        ]
    assert sum(SCORER(" ".join(words))) == pytest.approx(
        sum(weight for _, weight in paths)
    )


def test_composition_multiplies_and_union_adds_weights():
    swap = Transducer.explore(
        [0], "ab", lambda state, symbol: [("b" if symbol == "a" else "a", 2.0, 0)]
    )
    triple_b_at_odd_index = Transducer.explore(
        [0],
        "ab",
        lambda is_odd, symbol: [
            (symbol, 3.0 if is_odd and symbol == "b" else 1.0, 1 - is_odd)
        ],
    )
    lattice = [[(symbol, 1.0)] for symbol in "aaba"]
    assert swap.compose(triple_b_at_odd_index).weigh(lattice) == 2**4 * 3**2
    assert swap.union(triple_b_at_odd_index).weigh(lattice) == 2**4 + 1


def test_held_out_precision_and_recall(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables.folder)
    rows = (
        scores_df.filter("held_out")
        .join(queries.read_table(spark, large_tables.folder, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert (
        true_positives / sum(row.toxic for row in rows) > 0.93
        and true_positives / sum(row.predicted for row in rows) > 0.93
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_learns_stems_without_overfitting_to_near_duplicates(spark, make_documents):
    rng = random.Random(1)
    words = [f"w{i}x" for i in range(3000)]
    clean_texts = [" ".join(rng.choices(words, k=80)) for _ in range(600)]
    rows = [
        (n, text + f" blort{n} blort{n}y" * (n % 10 == 0))
        for n, text in enumerate(clean_texts)
    ]
    rows += [(1000 + 10 * n, f"{rows[0][1]} {n}") for n in range(200)]
    documents = make_documents(rows)
    labels_df = documents.select(
        "doc_id", when(col("doc_id") != 7, col("doc_id") % 10 == 0).alias("toxic")
    )
    model = fit_toxicity(documents, labels_df)
    assert {
        term[:5]
        for term in model.insults.keys() - ToxicityModel.untrained().insults.keys()
    } == {"blort"}
    unseen_df = make_documents(
        [(1, f"{clean_texts[0]} blortish blorts"), (2, clean_texts[0])]
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model, 0.3).collect()] == [2]


@pytest.mark.parametrize("size", [2_000, 52_000])
def test_lexicon_includes_all_insults_supported_by_training_data(make_documents, size):
    def make_two_char_words(start_codepoint, count):
        return [
            chr(start_codepoint + i // 300) + chr(0x4E00 + i % 300)
            for i in range(count)
        ]

    rng = random.Random(5)
    insults = make_two_char_words(0x5000, size)
    rows = [(n, " ".join(rng.sample(insults, size))) for n in range(12)]
    rows += [
        (n, " ".join(rng.sample(make_two_char_words(0x6000, size), size)))
        for n in range(12, 32)
    ]
    documents = make_documents(rows)
    assert fit_toxicity(
        documents, documents.selectExpr("doc_id", "doc_id < 12 AS toxic")
    ).insults.keys() > {*insults}


def test_handles_edge_case_rows(make_documents):
    documents = make_documents(
        [
            (1, None),
            (2, ""),
            (None, "calm " * 200_000),
            (4, "you stupid idiot"),
            (4, "you stupid idiot"),
        ]
    )
    model = fit_toxicity(
        documents.limit(0), documents.selectExpr("doc_id", "1 AS toxic")
    )
    assert model == ToxicityModel.untrained()
    scores = [
        row.toxicity
        for row in score_toxicity(
            documents.withColumn("toxicity", documents.key), model
        ).collect()
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 0.3 < scores[3] == scores[4] < 1
    assert drop_toxic(documents, model, 0.3).collect() == documents.collect()[:3]
    assert drop_toxic(documents.limit(0), model, 0.3).count() == 0
