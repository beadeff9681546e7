"""Probabilistic automata inferred from example strings by merging states of their prefix tree."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush


@dataclass
class State:
    """How many examples pass here, how many end here, and where each character leads how often."""

    visits: int = 0
    ends: int = 0
    steps: dict[str, list] = field(default_factory=dict)


def prefix_tree(examples: Iterable[str]) -> list[State]:
    states = [State()]
    for example in examples:
        at = 0
        for character in example:
            states[at].visits += 1
            step = states[at].steps.setdefault(character, [len(states), 0])
            if step[0] == len(states):
                states.append(State())
            step[1] += 1
            at = step[0]
        states[at].visits += 1
        states[at].ends += 1
    return states


def _compatible(states: list[State], one: int, other: int, width: float) -> bool:
    """Whether no share of ends or characters differs significantly between two states or those that follow them."""
    pairs = [(one, other)]
    while pairs:
        first, second = (states[number] for number in pairs.pop())
        bound = width * (first.visits ** -0.5 + second.visits ** -0.5)
        if bound >= 1:
            continue  # too few visits to tell anything apart, here and in what follows
        if abs(first.ends / first.visits - second.ends / second.visits) > bound:
            return False
        for character in first.steps.keys() | second.steps.keys():
            left, right = first.steps.get(character), second.steps.get(character)
            if abs((left[1] if left else 0) / first.visits - (right[1] if right else 0) / second.visits) > bound:
                return False
            if left and right:
                pairs.append((left[0], right[0]))
    return True


def _fold(states: list[State], into: int, tree: int) -> Iterator[tuple[int, str]]:
    """Adds a subtree's counts to a state and to what follows it; yields the steps that this gives to states."""
    pairs = [(into, tree)]
    while pairs:
        number, below = pairs.pop()
        target, source = states[number], states[below]
        target.visits += source.visits
        target.ends += source.ends
        for character, (after, count) in source.steps.items():
            known = target.steps.get(character)
            if known:
                known[1] += count
                pairs.append((known[0], after))
            else:
                target.steps[character] = [after, count]
                yield number, character


@dataclass
class Automaton:
    states: list[State]
    #: Characters that a state has not seen share the weight of one example.
    alphabet: int = 96

    def log_likelihood(self, text: str, least: float = -math.inf) -> float:
        """Natural logarithm of the probability of exactly this text, or minus infinity as soon as it is below `least`.

        An unseen character leaves the state unchanged.
        """
        total, state = 0.0, self.states[0]
        for character in text:
            step = state.steps.get(character)
            total += math.log(((step[1] if step else 0) + 1 / self.alphabet) / (state.visits + 1))
            if total < least:
                return -math.inf  # every further character only makes it less likely
            state = self.states[step[0]] if step else state
        return total + math.log((state.ends + 1 / self.alphabet) / (state.visits + 1))


def infer(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """The automaton of the examples: state by state, those reached most often first, each merges with the first
    compatible one that was kept, or is kept itself.

    Two states are compatible unless a Hoeffding bound at level `significance` tells their shares apart. The result
    depends on the set of examples, not on their order.
    """
    states = prefix_tree(sorted(examples))
    width = math.sqrt(0.5 * math.log(2 / significance))
    kept: dict[int, int] = {}
    open_steps: list[tuple[int, int, str]] = []

    def wait_for(number: int, character: str) -> None:
        heappush(open_steps, (-states[number].steps[character][1], number, character))

    def keep(number: int) -> None:
        kept[number] = len(kept)
        for character in states[number].steps:
            wait_for(number, character)

    keep(0)
    while open_steps:
        _, number, character = heappop(open_steps)
        step = states[number].steps[character]
        if step[0] in kept:
            continue
        match = next((old for old in kept if _compatible(states, old, step[0], width)), None)
        if match is None:
            keep(step[0])
            continue
        tree, step[0] = step[0], match
        for changed, gained in _fold(states, match, tree):
            if changed in kept:
                wait_for(changed, gained)
    return Automaton([State(states[old].visits, states[old].ends, {character: [kept[to], count] for character, (to, count)
                                                                   in states[old].steps.items()}) for old in kept])
