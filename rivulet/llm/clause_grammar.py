"""A finite-state grammar of hurtful clauses.

Three small transducers read the classes of a clause's words. The first marks
what is negated, the second what is reported speech, and the third what is aimed
at somebody. They are composed into one, which reads each clause once.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

# Classes of words, the input of the grammar.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
CLASSES = (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT)
# What the grammar also writes: an insult in another light, or AIMED at the target that follows an insult.
NEGATED, REPORTED, AIMED_INSULT, AIMED, AIMED_THREAT = "negated", "reported", "aimed insult", "aimed", "aimed threat"

NEGATION_REACH = 3  # words after a negation that it covers
TARGET_REACH = 4  # words between an insult or threat and its target

Rule = Callable[[Hashable, str], tuple[Hashable, str]]


class Transducer(NamedTuple):
    """``arcs[state][symbol]`` is (next state, output); state 0 is the start."""

    arcs: list[dict[str, tuple[int, str]]]

    def read(self, symbols: Iterable[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, made = self.arcs[state][symbol]
            out.append(made)
        return out


def transducer(start: Hashable, symbols: Iterable[str], rule: Rule) -> Transducer:
    """The transducer whose arcs ``rule`` gives for every state that can be reached from ``start``."""
    symbols, numbers, arcs = tuple(symbols), {start: 0}, []
    states = [start]
    for state in states:
        row = {}
        for symbol in symbols:
            target, made = rule(state, symbol)
            if target not in numbers:
                numbers[target] = len(states)
                states.append(target)
            row[symbol] = numbers[target], made
        arcs.append(row)
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads as ``second`` does what ``first`` writes."""

    def rule(states, symbol):
        state, made = first.arcs[states[0]][symbol]
        after, out = second.arcs[states[1]][made]
        return (state, after), out

    return transducer((0, 0), first.arcs[0], rule)


def negation(left: int, symbol: str) -> tuple[int, str]:
    """The state counts the words that the last negation still covers."""
    if symbol == NEGATION:
        return NEGATION_REACH, symbol
    if left and symbol in (INSULT, THREAT):
        return left - 1, NEGATED if symbol == INSULT else OTHER
    return max(0, left - 1), symbol


def reporting(reported: bool, symbol: str) -> tuple[bool, str]:
    """After a verb of saying, the rest of the clause is somebody else's."""
    if symbol == REPORT:
        return True, OTHER
    if reported and symbol in (INSULT, THREAT, TARGET):
        return True, REPORTED if symbol == INSULT else OTHER
    return reported, symbol


def aiming(near: tuple[str, int], symbol: str) -> tuple[tuple[str, int], str]:
    """The state holds the last insult, threat or target that is near enough to be paired."""
    kind, left = near
    if symbol in (INSULT, THREAT, TARGET):
        pairs = {(TARGET, INSULT): AIMED_INSULT, (INSULT, TARGET): AIMED, (THREAT, TARGET): AIMED_THREAT}
        if (kind, symbol) in pairs:
            return (OTHER, 0), pairs[kind, symbol]
        return (symbol, TARGET_REACH), INSULT if symbol == INSULT else OTHER
    return ((kind, left - 1) if left > 1 else (OTHER, 0)), symbol if symbol in (NEGATED, REPORTED) else OTHER


def clause_grammar() -> Transducer:
    """One output for every word: INSULT, NEGATED, REPORTED, AIMED_INSULT, AIMED, AIMED_THREAT or OTHER."""
    marked = transducer(0, CLASSES, negation)
    spoken = transducer(False, (*CLASSES, NEGATED), reporting)
    aimed = transducer((OTHER, 0), (*CLASSES, NEGATED, REPORTED), aiming)
    return compose(compose(marked, spoken), aimed)
