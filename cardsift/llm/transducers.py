"""Epsilon-free weighted finite-state transducers. Weights multiply along a path and add across paths."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

State = Hashable
# (output symbol, weight, target state)
Arc = tuple[str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arcs`` maps (state, input symbol) to transitions; ``final`` holds final weights."""

    starts: tuple[State, ...]
    arcs: Mapping[tuple[State, str], Sequence[Arc]]
    final: Mapping[State, float]

    @classmethod
    def explore(
        cls,
        starts: Iterable[State],
        symbols: Iterable[str],
        get_arcs: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by calling ``get_arcs`` on all reachable states, numbering them in discovery order."""
        states = list(starts)
        symbols = list(symbols)
        arcs = {}
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        start_ids = tuple(state_ids.values())
        for state in states:
            for symbol in symbols:
                for output, weight, target in get_arcs(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs.setdefault((state_ids[state], symbol), []).append(
                        (output, weight, state_ids[target])
                    )
        return cls(
            start_ids, arcs, {state_ids[state]: final_weight(state) for state in states}
        )

    @property
    def symbols(self) -> list[str]:
        return sorted({symbol for _, symbol in self.arcs})

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer with the paths of both this one and ``other``."""
        operands = (self, other)

        def get_arcs(state: tuple, symbol: str) -> Iterable[Arc]:
            side, src = state
            return [
                (output, weight, (side, dst))
                for output, weight, dst in operands[side].arcs.get((src, symbol), ())
            ]

        starts = [(side, start) for side in (0, 1) for start in operands[side].starts]
        symbols = sorted({*self.symbols, *other.symbols})
        return self.explore(
            starts, symbols, get_arcs, lambda state: operands[state[0]].final[state[1]]
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def get_arcs(state: tuple, symbol: str) -> Iterable[Arc]:
            for intermediate, first_weight, first_target in self.arcs.get(
                (state[0], symbol), ()
            ):
                for output, second_weight, second_target in other.arcs.get(
                    (state[1], intermediate), ()
                ):
                    yield output, first_weight * second_weight, (
                        first_target,
                        second_target,
                    )

        starts = [(first, second) for first in self.starts for second in other.starts]
        return self.explore(
            starts,
            self.symbols,
            get_arcs,
            lambda state: self.final[state[0]] * other.final[state[1]],
        )

    def weigh(self, lattice: Iterable[Sequence[tuple[str, float]]]) -> float:
        """Sum all path weights (forward algorithm) over a lattice of weighted candidate symbols per position."""
        state_weights = dict.fromkeys(self.starts, 1.0)
        for candidates in lattice:
            next_weights: dict[State, float] = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, symbol_weight in candidates:
                    for _, arc_weight, target in self.arcs.get((state, symbol), ()):
                        next_weights[target] += (
                            state_weight * symbol_weight * arc_weight
                        )
            state_weights = next_weights
        return sum(
            state_weight * self.final[state]
            for state, state_weight in state_weights.items()
        )
