"""Toxicity grammar: five small weighted finite-state transducers, composed into one that scores clauses.

Each transducer maps an input symbol to an output symbol and a weight, and its output is the next one's input. Weights
multiply along the cascade. A clause's score is the sum over its insults and threats, times its final arc's weight.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from functools import partial, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    HARM = auto()
    SPEAKER = auto()
    # INTENT (a wish or plan) is attributed to the speaker only after SPEAKER; RESOLVE implies the speaker on its own.
    INTENT = auto()
    RESOLVE = auto()
    INTENSIFIER = auto()
    FILLER = auto()
    ARTICLE = auto()
    LINK = auto()
    # References to a person: object after the verb, object before the verb, possessive, and any other role.
    TARGET = auto()
    EARLY_TARGET = auto()
    OWNER = auto()
    PERSON = auto()
    KIN = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Emitted only by transducers.
    THREAT = auto()
    MATCH = auto()


CLAUSE_DELIMITERS = (Symbol.PAUSE, Symbol.STOP)
# A sentence can contain an offence only if it contains a trigger.
TRIGGERS = (Symbol.INSULT, Symbol.HARM)
OFFENCES = (Symbol.INSULT, Symbol.THREAT)

_PERSON_SYMBOLS = (Symbol.TARGET, Symbol.EARLY_TARGET, Symbol.OWNER, Symbol.PERSON)
# These may appear anywhere between a subject and its verb, as in "I am not really going to".
_AUXILIARIES = (
    Symbol.INTENT,
    Symbol.RESOLVE,
    Symbol.FILLER,
    Symbol.NEGATION,
    Symbol.INTENSIFIER,
    Symbol.EARLY_TARGET,
)

# Negation scope in words, not counting auxiliaries and harm verbs.
SCOPE = 3

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class GrammarWeights:
    """Context multipliers applied to the weight of an insult or threat."""

    reported: float = 0.3
    negated: float = 0.05
    intensified: float = 1.5
    threat: float = 2.0
    targeted: float = 2.0


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs[state][symbol]`` holds the next state, output symbol and weight. ``STOP`` resets to state 0.
    """

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def of(
        cls, initial_state: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            outgoing_arcs = [transition(state, symbol) for symbol in Symbol]
            for target, _, _ in outgoing_arcs:
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            arcs.append(
                tuple(
                    (state_ids[target], output, weight)
                    for target, output, weight in outgoing_arcs
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, second_output, second_weight = other.arcs[states[1]][
                first_output
            ]
            return (
                (first_state, second_state),
                second_output,
                first_weight * second_weight,
            )

        return Transducer.of((0, 0), transition)

    def matches(
        self, symbols: Sequence[int], weights: Sequence[float]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the start index, closing delimiter index and score of each matched clause in the given sentences."""
        state, clause_start, score = 0, 0, 0.0
        for i, symbol in enumerate(symbols):
            state, output, weight = self.arcs[state][symbol]
            if output in (Symbol.INSULT, Symbol.THREAT):
                score += weights[i] * weight
            elif symbol in CLAUSE_DELIMITERS:
                if output == Symbol.MATCH:
                    yield clause_start, i, score * weight
                clause_start, score = i + 1, 0.0


def build_cascade(weights: GrammarWeights) -> list[Transducer]:
    rules = (
        (_ThreatState(), _threat_rule),
        (None, _reported_speech_rule),
        (0, _negation_rule),
        (False, _insult_rule),
        (_ClauseState(), _target_rule),
    )
    return [
        Transducer.of(initial_state, partial(rule, weights))
        for initial_state, rule in rules
    ]


def build_grammar(weights: GrammarWeights) -> Transducer:
    return reduce(Transducer.compose, build_cascade(weights))


def _reported_speech_rule(
    weights: GrammarWeights, opener: Symbol | None, symbol: Symbol
) -> Arc:
    """Weight offences as reported speech if they are quoted or follow a reporting verb in the same sentence."""
    if symbol == Symbol.STOP or symbol == opener == Symbol.QUOTE:
        opener = None
    elif symbol == Symbol.QUOTE or (symbol == Symbol.REPORT and opener is None):
        opener = symbol
    return opener, symbol, weights.reported if opener and symbol in OFFENCES else 1.0


def _negation_rule(weights: GrammarWeights, reach: int, symbol: Symbol) -> Arc:
    weight = weights.negated if reach and symbol in OFFENCES else 1.0
    if symbol == Symbol.NEGATION or symbol in CLAUSE_DELIMITERS:
        return SCOPE * (symbol == Symbol.NEGATION), symbol, weight
    return (
        reach if symbol in (*_AUXILIARIES, Symbol.HARM) else max(reach - 1, 0),
        symbol,
        weight,
    )


def _insult_rule(weights: GrammarWeights, intensified: bool, symbol: Symbol) -> Arc:
    weight = weights.intensified if intensified and symbol == Symbol.INSULT else 1.0
    return symbol in (Symbol.INTENSIFIER, Symbol.INSULT), symbol, weight


class _ExpectedToken(Enum):
    """The next token required by the threat pattern. The ``_SOON`` variants allow one intervening word."""

    NOTHING = auto()
    INTENT_SOON = auto()
    INTENT = auto()
    VERB_SOON = auto()
    VERB = auto()
    OBJECT = auto()
    KIN = auto()


class _ThreatState(NamedTuple):
    """State of the threat rule. It initially expects a verb, since a sentence may be an imperative."""

    expected: _ExpectedToken = _ExpectedToken.VERB
    is_intended: bool = False
    has_object: bool = False


def _threat_rule(weights: GrammarWeights, state: _ThreatState, symbol: Symbol) -> Arc:
    """Emit ``THREAT`` when a harm verb is intended or commanded by the speaker and has a person as its object."""
    is_verb = symbol == Symbol.HARM and state.expected in (
        _ExpectedToken.VERB_SOON,
        _ExpectedToken.VERB,
    )
    is_object = (state.expected, symbol) in (
        (_ExpectedToken.OBJECT, Symbol.TARGET),
        (_ExpectedToken.KIN, Symbol.KIN),
    )
    if is_object or (is_verb and state.has_object):
        return (
            state._replace(expected=_ExpectedToken.NOTHING),
            Symbol.THREAT,
            weights.threat,
        )
    if symbol in CLAUSE_DELIMITERS:
        return (
            _ThreatState(is_intended=state.is_intended and symbol == Symbol.PAUSE),
            symbol,
            1.0,
        )
    expected = _ExpectedToken.OBJECT if is_verb else _next_expected_token(state, symbol)
    is_intended = state.is_intended or expected == _ExpectedToken.VERB_SOON
    has_object = state.has_object or symbol == Symbol.EARLY_TARGET
    return _ThreatState(expected, is_intended, has_object), symbol, 1.0


def _next_expected_token(state: _ThreatState, symbol: Symbol) -> _ExpectedToken:
    match symbol, state.expected:
        case Symbol.SPEAKER, _:
            return _ExpectedToken.INTENT_SOON
        case (Symbol.RESOLVE, _) | (
            Symbol.INTENT,
            _ExpectedToken.INTENT_SOON | _ExpectedToken.INTENT,
        ):
            return _ExpectedToken.VERB_SOON
        case Symbol.LINK, _ if state.is_intended:
            return _ExpectedToken.VERB
        case Symbol.OWNER, _ExpectedToken.OBJECT:
            return _ExpectedToken.KIN
        case _, expected if (
            symbol in _AUXILIARIES and expected != _ExpectedToken.OBJECT
        ):
            return expected
    return {
        _ExpectedToken.INTENT_SOON: _ExpectedToken.INTENT,
        _ExpectedToken.VERB_SOON: _ExpectedToken.VERB,
    }.get(state.expected, _ExpectedToken.NOTHING)


class _ClauseState(NamedTuple):
    insults: bool = False
    addresses: bool = False
    threatens: bool = False
    may_threaten: bool = False


def _target_rule(weights: GrammarWeights, seen: _ClauseState, symbol: Symbol) -> Arc:
    """Emit ``MATCH`` at the end of a clause containing an insult or threat, weighted higher if it targets a person.

    A person followed by an article is an indirect object, not the target of a threat: "I will shoot you an email".
    """
    has_threat = seen.threatens or (seen.may_threaten and symbol != Symbol.ARTICLE)
    if symbol not in CLAUSE_DELIMITERS:
        has_insult = seen.insults or symbol == Symbol.INSULT
        has_target = seen.addresses or symbol in _PERSON_SYMBOLS
        pending_state = _ClauseState(
            has_insult, has_target, may_threaten=symbol == Symbol.THREAT
        )
        return (
            _ClauseState(threatens=True) if has_threat else pending_state,
            symbol,
            1.0,
        )
    if not (has_threat or seen.insults):
        return _ClauseState(), symbol, 1.0
    return (
        _ClauseState(),
        Symbol.MATCH,
        weights.targeted if has_threat or seen.addresses else 1.0,
    )
