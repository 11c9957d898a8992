"""Grammar for matching abusive clauses, composed of five weighted finite-state transducers.

Words are first mapped to roles. Each transducer then rewrites that stream, one symbol at a time,
and contributes a weight. The symbol that completes a pattern becomes a ``Match``, and the product
of the weights on that transition is the clause's contribution to the toxicity log odds.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import Enum, IntEnum, auto
from functools import cache
from typing import NamedTuple


class Role(IntEnum):
    """The role of a token in a clause. ``CLAUSE_END`` and higher values terminate the clause."""

    PLAIN = 0
    INSULT = 1
    HARSH = 2
    HARM = 3
    INTENT = 4
    TARGET = 5
    OBJECT = 6
    NEGATION = 7
    REPORT = 8
    BELIEF = 9
    SPEAKER = 10
    SILENT = 11
    CLAUSE_END = 12
    QUOTE = 13
    SENTENCE_END = 14
    LINE_END = 15


# Seed vocabulary in English, German, French and Spanish. HARSH words are insults only when they
# target someone; OBJECT is a pronoun that precedes its verb; "t" comes from tokenizing "n't".
_WORDS_BY_ROLE = {
    Role.INSULT: """idiot idiots moron morons imbecile cretin loser losers scum scumbag bastard
        asshole dumbass jackass bitch halfwit dummkopf arschloch trottel vollidiot abschaum
        connard connasse abruti crétin imbécile salaud idiota imbécil gilipollas cabrón pendejo""",
    Role.HARSH: """stupid dumb pathetic worthless useless disgusting ugly trash garbage clown fool
        pig filth vermin freak dumm blöd schwein stupide débile minable estúpido tonto basura""",
    Role.HARM: """kill murder stab shoot strangle hurt torture lynch rape töten umbringen erstechen
        tuer buter égorger matar matarte apuñalar""",
    Role.INTENT: "will ll gonna going shall should go werde werden vais allons voy vamos",
    Role.TARGET: "you yourself he she they him her them du bist seid tu toi êtes tú eres sois",
    Role.OBJECT: "dich euch te vous",
    Role.NEGATION: "not never no nobody t nicht nie kein keine ne pas jamais nunca nadie",
    Role.REPORT: """said says called calls calling told wrote shouted yelled quoted claimed
        sagte nannte schrieb disait traité écrit dijo llamó escribió""",
    Role.BELIEF: "think believe mean say saying glaube denke pense crois creo pienso",
    Role.SPEAKER: "i we ich wir je nous yo",
    Role.SILENT: "' ’ - * _",
    Role.CLAUSE_END: ", ; : ( ) — but however aber sondern mais pero sino",
    Role.QUOTE: '" “ ” „ « »',
    Role.SENTENCE_END: ". ! ? … 。",
}
SEED_LEXICON = {
    word: role for role, words in _WORDS_BY_ROLE.items() for word in words.split()
}
SEED_LEXICON["\n"] = Role.LINE_END

TRIGGERS = (Role.INSULT, Role.HARSH, Role.HARM)
MAX_TOKEN_DISTANCE = 4


class TargetedTrigger(NamedTuple):
    """A trigger word that follows its target within ``MAX_TOKEN_DISTANCE`` tokens."""

    role: Role


class Match(NamedTuple):
    """A completed pattern, such as 'negated aimed insult'."""

    pattern: str


type Symbol = Role | TargetedTrigger | Match
type Move = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic FST: ``step(state, symbol)`` returns the next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Move]


def _closes_clause(symbol: Symbol) -> bool:
    return isinstance(symbol, Role) and symbol >= Role.CLAUSE_END


def _countdown(window: int, symbol: Symbol) -> int:
    return 0 if _closes_clause(symbol) else max(window - 1, 0)


def _target_step(state: tuple[Role | None, int], symbol: Symbol) -> Move:
    """Mark insults that follow a person, and violent verbs that follow an object, as targeted."""
    if symbol in (Role.TARGET, Role.OBJECT):
        return (symbol, MAX_TOKEN_DISTANCE), symbol, 1.0
    target_role, window = state
    is_targetable = symbol in (Role.INSULT, Role.HARSH) or (symbol, target_role) == (
        Role.HARM,
        Role.OBJECT,
    )
    next_window = _countdown(window, symbol)
    output = TargetedTrigger(symbol) if window and is_targetable else symbol
    return (target_role if next_window else None, next_window), output, 1.0


def _insult_step(abusive_so_far: bool, symbol: Symbol) -> Move:
    """Weight abusive words by whether they are targeted or follow other abuse in the clause."""
    if symbol in (TargetedTrigger(Role.INSULT), TargetedTrigger(Role.HARSH)):
        return True, Match("aimed insult"), 7.5
    if symbol not in (Role.INSULT, Role.HARSH):
        return abusive_so_far and not _closes_clause(symbol), symbol, 1.0
    if abusive_so_far:
        return True, Match("piled insults"), 6.0
    if symbol is Role.INSULT:
        return True, Match("insult"), 5.0
    return True, Match("harsh word"), 0.5


def _threat_step(state: tuple[int, int, bool], symbol: Symbol) -> Move:
    """Match a violent verb with its target; an intent word shortly before makes it a threat."""
    intent_window, awaiting_target, has_intent = state
    if symbol is Role.INTENT:
        return (MAX_TOKEN_DISTANCE, 0, False), symbol, 1.0
    if symbol is Role.HARM:
        return (0, 1, intent_window > 0), symbol, 1.0
    if (
        symbol == TargetedTrigger(Role.HARM)
        or awaiting_target
        and symbol in (Role.TARGET, Role.OBJECT)
    ):
        pattern, weight = (
            ("threat", 8.0) if intent_window or has_intent else ("violent phrase", 1.5)
        )
        return (0, 0, False), Match(pattern), weight
    return (_countdown(intent_window, symbol), 0, False), symbol, 1.0


def _negation_step(state: tuple[int, bool], symbol: Symbol) -> Move:
    """Down-weight matches that complete shortly after a negation in the same clause.

    A later target pronoun ends the negation scope, as in "I don't care you idiot", unless a belief
    verb extends it, as in "I don't think you are an idiot".
    """
    window, scope_extended = state
    if symbol is Role.NEGATION or window and symbol is Role.BELIEF:
        return (MAX_TOKEN_DISTANCE, symbol is Role.BELIEF), symbol, 1.0
    if window and isinstance(symbol, Match):
        return state, Match(f"negated {symbol.pattern}"), 0.1
    if symbol is Role.TARGET:
        return (
            (
                (
                    MAX_TOKEN_DISTANCE
                    if scope_extended or window == MAX_TOKEN_DISTANCE
                    else 0
                ),
                False,
            ),
            symbol,
            1.0,
        )
    next_window = _countdown(window, symbol)
    return (next_window, scope_extended and next_window > 0), symbol, 1.0


class _SpeakerState(Enum):
    """Speaker attribution for the current token."""

    AUTHOR = auto()
    AUTHOR_AS_SUBJECT = auto()
    REPORTED = auto()
    QUOTED = auto()


def _reported_speech_step(voice: _SpeakerState, symbol: Symbol) -> Move:
    """Down-weight matches after a reporting verb, until the end of its sentence or quotation.

    The speech must be attributed to someone else: quotation marks alone and "I said" do not count.
    """
    terminator = Role.QUOTE if voice is _SpeakerState.QUOTED else Role.SENTENCE_END
    if symbol is terminator or symbol is Role.LINE_END:
        return _SpeakerState.AUTHOR, symbol, 1.0
    if voice in (_SpeakerState.REPORTED, _SpeakerState.QUOTED):
        if isinstance(symbol, Match):
            return voice, Match(f"reported {symbol.pattern}"), 0.2
        return _SpeakerState.QUOTED if symbol is Role.QUOTE else voice, symbol, 1.0
    if symbol is Role.REPORT and voice is _SpeakerState.AUTHOR:
        return _SpeakerState.REPORTED, symbol, 1.0
    return (
        (
            _SpeakerState.AUTHOR_AS_SUBJECT
            if symbol is Role.SPEAKER
            else _SpeakerState.AUTHOR
        ),
        symbol,
        1.0,
    )


TRANSDUCERS = (
    Transducer((None, 0), _target_step),
    Transducer(False, _insult_step),
    Transducer((0, 0, False), _threat_step),
    Transducer((0, False), _negation_step),
    Transducer(_SpeakerState.AUTHOR, _reported_speech_step),
)


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each one consumes the output of the previous one."""

    def step(states: tuple, symbol: Symbol) -> Move:
        next_states, combined_weight = [], 1.0
        for transducer, state in zip(transducers, states, strict=True):
            state, symbol, weight = transducer.step(state, symbol)
            next_states.append(state)
            combined_weight *= weight
        return tuple(next_states), symbol, combined_weight

    return Transducer(tuple(transducer.start for transducer in transducers), step)


class Grammar(NamedTuple):
    """A compiled transition table and its pattern weights.

    ``arcs[state][role]`` holds the next state and any matched pattern. Each line starts in state 0.
    """

    arcs: list[list[tuple[int, str | None]]]
    weights: dict[str, float]

    def clauses(self, roles: Iterable[int]) -> Iterator[str]:
        """Yield the highest-weighted pattern of each matching clause."""
        state, best_pattern = 0, None
        for role in (*roles, Role.LINE_END):
            state, pattern = self.arcs[state][role]
            if pattern and (
                not best_pattern or self.weights[pattern] > self.weights[best_pattern]
            ):
                best_pattern = pattern
            if best_pattern and role >= Role.CLAUSE_END:
                yield best_pattern
                best_pattern = None


@cache
def grammar() -> Grammar:
    """Compile the five composed transducers into a transition table over the reachable states."""
    transducer = compose(*TRANSDUCERS)
    states, arcs, weights = [transducer.start], [], {}
    state_ids = {transducer.start: 0}
    for state in states:
        arcs.append([])
        for role in Role:
            next_state, output, weight = transducer.step(state, role)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            pattern = output.pattern if isinstance(output, Match) else None
            if pattern:
                weights[pattern] = weight
            arcs[-1].append((state_ids[next_state], pattern))
    return Grammar(arcs, weights)
