"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each read a clause's symbols, pass them through or rewrite them, and weight
each transition. They are composed into one transducer by multiplying their weights. A clause's
score is the sum over transitions that emit a scored symbol, so "you idiot" scores higher than
"idiot", which scores higher than "he called her an idiot" and "not an idiot".
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    VIOLENCE = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    SAYING = auto()
    QUOTE = auto()
    # Output-only symbols emitted by transducers.
    ABUSE = auto()
    THREAT = auto()
    DENIAL = auto()


# Seed lexicon, available before any training on labels. Words are split at apostrophes, so
# "ll" and "t" represent the contractions of "will" and "not".
LEXICON = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak idiot
        idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly
        vermin worthless estúpido idiota imbécil connard crétin imbécile arschloch dummkopf
    """,
    Symbol.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Symbol.INTENT: "going gonna ll shall should wanna want will",
    Symbol.TARGET: "you your yourself yourselves bist dich toi tu tú usted vous",
    Symbol.NEGATOR: "hardly neither never no nobody not t jamais kein keine nicht nunca pas",
    Symbol.SAYING: "called calls claimed quoted reported said says told wrote dijo dit sagte",
}

# Transition weights. A standalone insult has weight 1.
INTENSIFIER_WEIGHT = 1.25
TARGETED_WEIGHT = 2.0
EXPLICIT_THREAT_WEIGHT = 3.0
IMPLIED_THREAT_WEIGHT = 1.0
NEGATION_WEIGHT = 0.2
REPORTED_SPEECH_WEIGHT = 0.3

# Number of words for which an intent marker, violent verb or negation stays in scope.
SCOPE_WORDS = 3

# Maps (state, input symbol) to (next state, output symbol, weight). The initial state is None.
Transducer = Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

_SCORED_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT, Symbol.DENIAL)


def insult(intensified, symbol):
    """Rewrite insults as `ABUSE`, with a higher weight after an intensifier."""
    if symbol == Symbol.INSULT:
        return None, Symbol.ABUSE, INTENSIFIER_WEIGHT if intensified else 1.0
    return symbol == Symbol.INTENSIFIER or None, symbol, 1.0


def threat(state, symbol):
    """Emit `THREAT` for violence against a target, with a higher weight after an intent marker."""
    pending, reach = state or (None, 0)
    if symbol == Symbol.INTENT:
        return ("intent", SCOPE_WORDS), symbol, 1.0
    if symbol == Symbol.VIOLENCE:
        return (
            ("stated" if pending == "intent" else "implied", SCOPE_WORDS),
            symbol,
            1.0,
        )
    if symbol == Symbol.TARGET and pending in ("stated", "implied"):
        return (
            None,
            Symbol.THREAT,
            EXPLICIT_THREAT_WEIGHT if pending == "stated" else IMPLIED_THREAT_WEIGHT,
        )
    return (pending, reach - 1) if reach > 1 else None, symbol, 1.0


def negation(reach, symbol):
    """Rewrite abuse or a threat within the scope of a negator as `DENIAL`."""
    if symbol == Symbol.NEGATOR:
        return SCOPE_WORDS, symbol, 1.0
    if reach and symbol in _SCORED_SYMBOLS:
        return reach, Symbol.DENIAL, NEGATION_WEIGHT
    return (
        (reach - 1 or None) if reach and symbol == Symbol.WORD else reach,
        symbol,
        1.0,
    )


def target(seen, symbol):
    """Upweight targeted abuse. The target may appear before or after the abuse."""
    if symbol == Symbol.TARGET:
        return (
            (symbol, Symbol.ABUSE, TARGETED_WEIGHT - 1)
            if seen == Symbol.ABUSE
            else (symbol, symbol, 1.0)
        )
    if symbol == Symbol.ABUSE:
        return (
            (seen, symbol, TARGETED_WEIGHT)
            if seen == Symbol.TARGET
            else (symbol, symbol, 1.0)
        )
    return seen, symbol, 1.0


def reported_speech(opened_by, symbol):
    """Downweight scored symbols inside quotation marks or after a reporting verb."""
    if symbol == Symbol.QUOTE:
        return None if opened_by == Symbol.QUOTE else symbol, symbol, 1.0
    if symbol == Symbol.SAYING:
        return opened_by or symbol, symbol, 1.0
    return (
        opened_by,
        symbol,
        REPORTED_SPEECH_WEIGHT if opened_by and symbol in _SCORED_SYMBOLS else 1.0,
    )


CASCADE = (insult, threat, negation, target, reported_speech)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def transition(state, symbol):
        first_state, second_state = state or (None, None)
        first_state, symbol, first_weight = first(first_state, symbol)
        second_state, symbol, second_weight = second(second_state, symbol)
        return (first_state, second_state), symbol, first_weight * second_weight

    return transition


class Grammar:
    """A composition of transducers, compiled into a transition table of its reachable states."""

    def __init__(self, transducers: Iterable[Transducer] = CASCADE):
        transition = reduce(compose, transducers)
        states, self.table = [None], []
        for state in states:
            row = []
            for symbol in range(Symbol.QUOTE + 1):
                next_state, output, weight = transition(state, Symbol(symbol))
                if next_state not in states:
                    states.append(next_state)
                row.append(
                    (
                        states.index(next_state),
                        weight if output in _SCORED_SYMBOLS else 0.0,
                    )
                )
            self.table.append(row)

    def score(self, clause: Iterable[tuple[int, float]]) -> float:
        """Score a clause given as (symbol, word weight) pairs."""
        state, total = 0, 0.0
        for symbol, word_weight in clause:
            state, weight = self.table[state][symbol]
            total += weight * word_weight
        return total
