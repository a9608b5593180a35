"""Tokenize text into templates in which numbers, names and units are typed slots."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    mix64,
    run_starts,
    span_hashes,
)
from tallyhouse.llm.texts import Texts, fold_case, translate

# Token kinds. Every kind except WORD is a slot.
WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of time, length, mass, volume, money and proportion. Matched only after a number, with an optional plural "s".
_UNITS = """
    second minute hour day week month year ms sec min hr h
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer inch inches foot feet yard mile
    mm cm m km ft yd mi mph kph
    milligram gram kilogram tonne ton ounce pound mg g kg oz lb
    millilitre milliliter litre liter cup pint quart gallon ml l
    cent dollar euro yen rupee usd eur gbp
    percent degree
""".split()
# English words that often start a sentence or question, so capitalisation does not mark them as names.
_SENTENCE_STARTERS = """
    the an this that these those each every all some he she it we they you his her its our their there
    what which who when where why how if is are was were do does did can will
    in on at for to of by with from after before and but or so then as find given suppose let
""".split()

_GAP, _SEPARATOR, _LOWER, _UPPER, _DIGIT, _SIGN, _IDEOGRAPH = range(7)


def _character_class(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character.isalpha() and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character in "%°" or unicodedata.category(character) == "Sc":
        return _SIGN
    return _SEPARATOR if character in ".,:/" else _GAP


def _lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their token kinds."""
    kind_by_word = {unit + suffix: UNIT for unit in _UNITS for suffix in ("", "s")}
    kind_by_word |= dict.fromkeys(_NUMBER_WORDS, NUMBER) | dict.fromkeys(
        _SENTENCE_STARTERS, WORD
    )
    offsets = lengths_to_offsets(np.array([len(word) for word in kind_by_word]))
    hashes = span_hashes(
        np.array(list(map(ord, "".join(kind_by_word))), np.uint32),
        offsets[:-1],
        offsets[1:],
    )
    return (
        np.sort(hashes),
        np.array(list(kind_by_word.values()), np.uint8)[np.argsort(hashes)],
    )


_LISTED, _LISTED_KINDS = _lexicon()


@dataclass(frozen=True)
class Tokens:
    """The tokens of a block, each with a case-folded hash, a kind and a character span within its text."""

    values: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def readings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield three ``(template, kinds)`` variants: all slots masked, all except names masked, and none masked.

        Names are detected by capitalisation, so the second variant is needed to match a copy in a different case.
        The third has no slots, so it matches a verbatim copy however many numbers, names and units it contains.
        """
        placeholders = mix64(np.arange(4))
        for kinds in (
            self.kinds,
            self.kinds * (self.kinds != NAME),
            np.full_like(self.kinds, WORD),
        ):
            template = self.values.copy()
            slots = np.flatnonzero(kinds)
            template[slots] = placeholders[kinds[slots]]
            yield template, kinds


def tokenize_texts(texts: Texts) -> Tokens:
    """Split texts into runs of letters, numerals such as ``1,250.5``, symbols such as ``$``, and single ideographs.

    All other characters are delimiters. A name is a word outside the lexicon that starts with an uppercase
    letter followed by a lowercase letter.
    """
    code_points, text_offsets = texts.code_points()
    folded, classes = translate(
        code_points, (fold_case, np.uint32), (_character_class, np.uint8)
    )
    run_classes = classes - ((classes == _UPPER) | (classes == _SEPARATOR))
    run_classes[1:-1][
        (classes[1:-1] == _SEPARATOR)
        & (classes[:-2] == _DIGIT)
        & (classes[2:] == _DIGIT)
    ] = _DIGIT
    boundaries = np.flatnonzero(run_starts(run_classes) | (run_classes >= _SIGN))
    token_runs = np.flatnonzero(run_classes[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    token_offsets = np.searchsorted(starts, text_offsets)
    first_char_classes = classes[starts]

    hashes = span_hashes(folded, starts, ends)
    kinds = ((first_char_classes == _UPPER) & (classes[starts + 1] == _LOWER)).astype(
        np.uint8
    ) * NAME
    lexicon_indices = find_sorted(_LISTED, hashes)
    kinds[lexicon_indices >= 0] = _LISTED_KINDS[lexicon_indices[lexicon_indices >= 0]]
    kinds[first_char_classes == _DIGIT] = NUMBER
    follows_number = np.append(False, kinds == NUMBER)
    follows_number[token_offsets] = False
    kinds[(kinds == UNIT) & ~follows_number[:-1]] = WORD
    kinds[first_char_classes == _SIGN] = UNIT

    text_starts = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    return Tokens(
        hashes, kinds, starts - text_starts, ends - text_starts, token_offsets
    )
