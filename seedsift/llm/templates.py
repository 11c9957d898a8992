"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ann walks 3 km" and "Bob Lee walks twenty five miles" both become "NAME walks NUMBER UNIT". Case and
punctuation are ignored. Each placeholder's original value, its slot, is stored as a hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedsift.llm import tokens

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)
_PLACEHOLDERS = tokens.mix_hashes(np.arange(PRONOUN + 1, dtype=np.uint64))

# English numerals.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, money and proportion; plurals add an s.
UNIT_WORDS = (
    """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot
    feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup
    pint second sec minute min hour h hr day week month year mph kph cent dollar euro yen rupee usd
    eur percent degree""".split()
)
# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words that are not names even when capitalized.
SENTENCE_STARTERS = """a an the this that these those there it its i we you they if when while after before
    then now how what which who why where in on at for from to of with by as and but or so is are
    was were do does did can each every all some find calculate compute solve given let suppose
    der die das ein eine wie wenn le la les un une si combien el los las una qué""".split()


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of texts flattened into one sequence of symbols.

    Symbol ``i`` covers words ``first[i]`` through ``last[i]`` of text ``rows[i]``. ``slots[i]`` is
    the hash of those words for a number, name or unit placeholder, and 0 otherwise.
    """

    symbols: np.ndarray
    slots: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def placeholder_counts(self, width: int) -> np.ndarray:
        """Count the slots and pronouns in each window of ``width`` symbols."""
        prefix_sums = tokens.counts_to_offsets(
            (self.slots != 0) | (self.symbols == _PLACEHOLDERS[PRONOUN])
        )
        return prefix_sums[width:] - prefix_sums[: max(len(prefix_sums) - width, 0)]


def build_symbol_sequences(texts: pa.Array) -> tuple[SymbolSequence, SymbolSequence]:
    """Return the literal and template symbol sequences for ``texts``."""
    words = tokens.split_words(texts)
    lower_vocabulary = pc.utf8_lower(words.vocabulary)
    hashes = tokens.hash_strings(lower_vocabulary)[words.ids]
    position = np.arange(len(hashes)) - words.offsets[words.rows]
    literal = SymbolSequence(
        hashes, np.zeros_like(hashes), words.rows, position, position
    )

    types = _classify_tokens(words.vocabulary, lower_vocabulary)[words.ids]
    prev_types = np.where(position > 0, np.roll(types, 1), WORD)
    # Words like "second" or "m" are units only after a number; "km/h" is a two-word unit.
    follows_number = (prev_types == NUMBER) | (prev_types == UNIT) & (
        np.roll(prev_types, 1) == NUMBER
    )
    types[(types == UNIT) & ~follows_number] = WORD
    is_slot = (types != WORD) & (types != PRONOUN)
    # Merge adjacent tokens of the same type, as in "1,250.75" or "Mary Ann", into a single slot.
    starts = np.flatnonzero(~is_slot | (position == 0) | (types != np.roll(types, 1)))
    ends = np.append(starts, len(hashes))[1:]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    slots = np.where(is_slot[starts], prefix_sums[ends] - prefix_sums[starts], 0)
    symbols = np.where(types == WORD, hashes, _PLACEHOLDERS[types])[starts]
    template = SymbolSequence(
        symbols, slots, words.rows[starts], position[starts], position[ends - 1]
    )
    return literal, template


def _classify_tokens(vocabulary: pa.Array, lower_vocabulary: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lower_vocabulary, pa.array(words))

    conditions = {
        NUMBER: pc.or_(pc.utf8_is_numeric(lower_vocabulary), is_in(NUMBER_WORDS)),
        PRONOUN: is_in(PRONOUNS),
        NAME: pc.and_not(
            pc.match_substring_regex(vocabulary, r"^\p{Lu}\p{Ll}"),
            is_in(SENTENCE_STARTERS),
        ),
        UNIT: is_in([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), WORD).astype(np.uint8)


def iter_window_hashes(
    texts: pa.Array, widths: list[int]
) -> Iterator[tuple[SymbolSequence, int, np.ndarray, np.ndarray]]:
    """Yield ``(sequence, width, starts, hashes)`` for literal and template windows of each width.

    Template windows without a placeholder are skipped because they would duplicate the
    corresponding literal window.
    """
    literal, template = build_symbol_sequences(texts)
    for width in widths:
        placeholder_counts = template.placeholder_counts(width)
        for sequence, include_mask in (
            (literal, True),
            (template, placeholder_counts > 0),
        ):
            starts = np.flatnonzero(
                tokens.valid_window_mask(sequence.rows, width) & include_mask
            )
            yield sequence, width, starts, tokens.window_hashes(
                sequence.symbols, width
            )[starts]
