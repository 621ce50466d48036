"""Weighted grammar for toxic clauses: (insult | threat) ∘ target ∘ negation ∘ reported speech.

A lexicon maps each token to one or two candidate symbols. The insult and threat transducers each tag one
attack in the clause, with one path per candidate position. The other three reweight the tagged attack by
its context. The clause score is the sum of all path weights.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from cardsift.llm.transducers import Arc, Transducer

# English words by grammar symbol. LINK words are fillers that may appear between the parts of a pattern.
WORD_CLASSES = {
    "PERSON": "you you're your yourself ya u ur he he's him she she's her they they're them",
    "SELF": "i i'm me myself we we're",
    "INTENT": "will i'll we'll gonna going shall should must deserve deserves hope want wanna",
    "NOT": "not no never nobody neither nor hardly isn't aren't wasn't weren't don't doesn't won't wouldn't ain't",
    "SAY": "said says wrote writes called calls calling told tells claimed claims shouted yelled posted quoted accused",
    "LINK": "a an the is are am was were be get to such so really very complete total utter just all of that bunch",
    "HARM": "kill killed murder murdered stab stabbed shoot shot strangle choke hurt beat beaten punch "
    "drown torture hang",
}
# Seed lexicon of English insults, which applies even without labelled data.
INSULTS = (
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile jerk loser losers moron "
    "moronic morons scum scumbag stupid"
).split()
INSULT_WEIGHT = 5.0
THREAT_WEIGHT = 12.0

_QUOTES = '"“”«»'
_PAUSES = (",", ":", "–", "—", " - ")
TOKEN = re.compile(rf"\w+(?:'\w+)?|[{_QUOTES}]|{'|'.join(_PAUSES)}")
_CLAUSE = re.compile(r"[^.!?;\n]+|\n")
_CONTEXT = ("PERSON", "SELF", "INTENT", "NOT", "SAY", "LINK", "PAUSE", "QUOTE", "WORD")
_FILLERS = ("LINK", "PAUSE")
_TAGGED_SYMBOLS = (*_CONTEXT, "ATTACK")


def _insult_arcs(marked: bool, symbol: str) -> Iterator[Arc]:
    if symbol != "INSULT":
        yield symbol, 1.0, marked
    elif not marked:
        yield "ATTACK", 1.0, True


def _threat_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Harm that is announced for a person ("will hurt you"), wished on one ("you should be shot") or only named."""
    keeps_state = symbol in (*_FILLERS, "NOT")
    if state == "done":
        yield from [(symbol, 1.0, "done")] * (symbol != "HARM")
    elif state == "needs a victim":
        yield from [(symbol, 1.0, "done" if symbol == "PERSON" else state)] * (
            symbol in ("PERSON", *_FILLERS)
        )
    elif symbol == "HARM":
        yield "ATTACK", {"intent": 1.0, "wish": 0.6}.get(state, 0.15), (
            "done" if state == "wish" else "needs a victim"
        )
    elif symbol == "INTENT":
        yield symbol, 1.0, "wish" if state in ("person", "wish") else "intent"
    else:
        yield symbol, 1.0, (
            "person" if symbol == "PERSON" else state if keeps_state else "open"
        )


def _target_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Upweight attacks adjacent to a person and downweight self-directed ones."""
    if symbol == "ATTACK":
        yield symbol, {"PERSON": 1.5, "SELF": 0.2}.get(state, 1.0), (
            "unaimed" if state == "open" else "done"
        )
    elif state in ("unaimed", "done"):
        yield symbol, 1.5 if (state, symbol) == ("unaimed", "PERSON") else 1.0, (
            state if symbol in _FILLERS else "done"
        )
    else:
        default_state = state if symbol in (*_FILLERS, "NOT") else "open"
        yield symbol, 1.0, symbol if symbol in ("PERSON", "SELF") else default_state


def _negation_arcs(negated: bool, symbol: str) -> Iterator[Arc]:
    """Downweight negated attacks.

    Negation scope spans only function words, ends at a comma or other pause, and is cancelled by a second negation.
    """
    extends_scope = symbol in ("LINK", "INTENT", "PERSON", "SAY")
    next_state = not negated if symbol == "NOT" else negated and extends_scope
    yield symbol, 0.05 if negated and symbol == "ATTACK" else 1.0, next_state


def _reported_speech_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Downweight attacks that are attributed to someone else or enclosed in quotation marks."""
    if state == "reported" or (symbol == "SAY" and state == "own"):
        next_state = "reported"
    elif symbol == "QUOTE":
        next_state = "own" if state == "quoted" else "quoted"
    else:
        next_state = (
            state if state == "quoted" else "speaker" if symbol == "SELF" else "own"
        )
    yield symbol, (
        {"reported": 0.1, "quoted": 0.3}.get(state, 1.0) if symbol == "ATTACK" else 1.0
    ), next_state


def build_transducers() -> tuple[Transducer, ...]:
    """Build the insult, threat, target, negation and reported speech transducers."""
    insult = Transducer.explore([False], (*_CONTEXT, "INSULT"), _insult_arcs, float)
    threat = Transducer.explore(
        ["open"],
        (*_CONTEXT, "HARM"),
        _threat_arcs,
        lambda state: float(state == "done"),
    )
    target = Transducer.explore(["open"], _TAGGED_SYMBOLS, _target_arcs)
    negation = Transducer.explore([False], _TAGGED_SYMBOLS, _negation_arcs)
    reported_speech = Transducer.explore(
        ["own"], _TAGGED_SYMBOLS, _reported_speech_arcs
    )
    return insult, threat, target, negation, reported_speech


def build_clause_grammar() -> Transducer:
    """Compose the union of the insult and threat transducers with the three context transducers."""
    insult, threat, *contexts = build_transducers()
    return reduce(Transducer.compose, contexts, insult.union(threat))


def normalise_text(text: str) -> str:
    return text.lower().replace("’", "'")


class ClauseScorer:
    """Scores clauses using a lexicon of weighted insults, where ``stem*`` matches any word with that prefix."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = build_clause_grammar()
        self._offers = {
            word: [(symbol, 1.0)]
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._offers |= {quote: [("QUOTE", 1.0)] for quote in _QUOTES}
        self._offers |= {pause: [("PAUSE", 1.0)] for pause in _PAUSES}
        attacks = dict.fromkeys(WORD_CLASSES["HARM"].split(), ("HARM", THREAT_WEIGHT))
        attacks |= {
            term: ("INSULT", weight)
            for term, weight in insults.items()
            if term not in self._offers
        }
        self._attacks = ahocorasick.Automaton()
        for term, candidate in sorted(attacks.items()):
            self._attacks.add_word(
                term.rstrip("*"), (len(term.rstrip("*")), term.endswith("*"), candidate)
            )
        self._attacks.make_automaton()

    def _attack_words(self, text: str) -> dict[int, tuple[str, float]]:
        """Return the symbol and weight of each word's longest lexicon match, keyed by start offset."""
        matches = {}
        for last, (length, is_stem, candidate) in self._attacks.iter(text):
            start = last + 1 - length
            if not text[start - 1 : start].isalnum() and (
                is_stem or not text[last + 1 : last + 2].isalnum()
            ):
                matches[start] = candidate
        return matches

    def _lattice(
        self, tokens: Iterable[re.Match], attacks: Mapping[int, tuple[str, float]]
    ) -> Iterator[list]:
        for token in tokens:
            attack = attacks.get(token.start())
            yield (
                [attack, ("LINK", 1.0)]
                if attack
                else self._offers.get(token[0], [("WORD", 1.0)])
            )

    def __call__(self, text: str) -> list[float]:
        """Score each clause that contains an attack term. An unclosed quotation extends to the end of its line."""
        text = normalise_text(text)
        attacks = self._attack_words(text)
        pending_offsets = sorted(attacks, reverse=True)
        scores = []
        in_quote = False
        for clause in _CLAUSE.finditer(text) if attacks else ():
            if pending_offsets and pending_offsets[-1] < clause.end():
                lattice = self._lattice(TOKEN.finditer(text, *clause.span()), attacks)
                scores.append(
                    self._grammar.weigh([*[self._offers['"']] * in_quote, *lattice])
                )
                while pending_offsets and pending_offsets[-1] < clause.end():
                    pending_offsets.pop()
            in_quote = (
                clause[0] != "\n" and in_quote != sum(map(clause[0].count, _QUOTES)) % 2
            )
        return scores
