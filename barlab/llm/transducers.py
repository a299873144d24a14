"""A grammar of abusive clauses, composed of five weighted finite-state transducers.

Each transducer maps an input symbol to an output symbol and a weight. Composition feeds the output of
one into the next and multiplies their weights. The first three detect attacks; the last two down-weight
attacks that are negated or occur in reported speech::

    "idiot"                   1      "you are not an idiot"      0.2
    "you are an idiot"        2      "he said you are an idiot"  0.6
    "I will kill you"         3      "take out the trash"        0
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes for words and punctuation. ``ATTACK`` is only emitted by transducers."""

    WORD = 0
    INSULT = 1
    SLIGHT = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    ATTACK = 9
    CLAUSE_END = 10
    SENTENCE_END = 11
    LINE_END = 12


Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic transducer: ``arc(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return the product transducer that applies ``second`` to the output of ``first``."""

    def arc(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def build_transition_table(transducer: Transducer) -> list[list[tuple[int, float]]]:
    """Map each reachable state and input symbol to the next state id and attack weight (0 if no attack)."""
    state_ids = {transducer.start: 0}
    states = [transducer.start]
    table = []
    for state in states:
        table.append([])
        for symbol in Symbol:
            next_state, output, weight = transducer.arc(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append(
                (state_ids[next_state], weight if output == Symbol.ATTACK else 0.0)
            )
    return table


def _update_scope(
    words_left: int, symbol: Symbol, trigger: Symbol, window_size: int
) -> int:
    """Return how many more words of the clause are within the scope of ``trigger``."""
    if symbol == trigger:
        return window_size
    return 0 if symbol >= Symbol.CLAUSE_END else max(words_left - 1, 0)


def _threat_arc(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Detect a violent verb with a person as its object. Stated intent increases the weight."""
    intent, violence = state
    if violence and symbol == Symbol.TARGET:
        return (0, 0), Symbol.ATTACK, 3.0 if intent else 2.0
    return (
        (
            _update_scope(intent, symbol, Symbol.INTENT, 5),
            _update_scope(violence, symbol, Symbol.VIOLENCE, 2),
        ),
        symbol,
        1.0,
    )


def _target_arc(aimed: int, symbol: Symbol) -> Arc:
    """Emit a double-weight ``INSULT`` for an ``INSULT`` or ``SLIGHT`` that targets a person."""
    next_state = _update_scope(aimed, symbol, Symbol.TARGET, 5)
    if aimed and symbol in (Symbol.INSULT, Symbol.SLIGHT):
        return next_state, Symbol.INSULT, 2.0
    return next_state, symbol, 1.0


def _insult_arc(after_insult: bool, symbol: Symbol) -> Arc:
    """Emit ``ATTACK`` for an ``INSULT`` and for any ``SLIGHT`` tokens directly after it."""
    if symbol == Symbol.INSULT or (after_insult and symbol == Symbol.SLIGHT):
        return True, Symbol.ATTACK, 1.0
    return False, symbol, 1.0


def _negation_arc(negated: int, symbol: Symbol) -> Arc:
    weight = 0.1 if negated and symbol == Symbol.ATTACK else 1.0
    return _update_scope(negated, symbol, Symbol.NEGATION, 4), symbol, weight


def _reported_speech_arc(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight attacks after a reporting verb in the same sentence, or inside a quote opened on the same line."""
    in_report, in_quote = state
    weight = 0.3 if (in_report or in_quote) and symbol == Symbol.ATTACK else 1.0
    in_report = symbol == Symbol.REPORT or (in_report and symbol < Symbol.SENTENCE_END)
    in_quote = in_quote != (symbol == Symbol.QUOTE) and symbol != Symbol.LINE_END
    return (in_report, in_quote), symbol, weight


THREAT = Transducer((0, 0), _threat_arc)
TARGET = Transducer(0, _target_arc)
INSULT = Transducer(False, _insult_arc)
NEGATION = Transducer(0, _negation_arc)
REPORTED_SPEECH = Transducer((False, False), _reported_speech_arc)

GRAMMAR = reduce(compose, (THREAT, TARGET, INSULT, NEGATION, REPORTED_SPEECH))

# English words and punctuation for each token class. SLIGHT words also have non-offensive uses.
_WORDS_BY_SYMBOL = {
    Symbol.INSULT: "asshole bastard cretin dimwit dumbass idiot idiots imbecile loser losers moron morons "
    "scum scumbag stupid",
    Symbol.SLIGHT: "clown coward disgusting dumb filth fool freak garbage jerk parasite pathetic pig rat "
    "trash ugly useless vermin worthless",
    Symbol.VIOLENCE: "choke hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENT: "going gonna i'll shall should we'll will",
    Symbol.TARGET: "he he's her him she she's you you're your yourself",
    Symbol.NEGATION: "ain't aren't don't isn't never no nobody not wasn't won't wouldn't",
    Symbol.REPORT: "accused alleged called claimed quoted reported said says shouted told wrote yelled",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.CLAUSE_END: ", ; : but",
    Symbol.SENTENCE_END: ". ! ?",
}
LEXICON = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
} | {"\n": Symbol.LINE_END}
