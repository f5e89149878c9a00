"""Template extraction: tokenize texts and replace numbers, names and units with typed slots."""

import unicodedata
from enum import IntEnum

import numpy as np

from yearbook.llm.words import hash_spans, mix_bits, sizes_to_offsets

# English number words, measurement and currency units, and abbreviations that count as units only after a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNITS_WITH_PLURAL = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    yard mile gram kilogram ton ounce pound milliliter liter litre cup pint quart gallon degree cent dollar euro rupee
""".split()
UNITS = [*_UNITS_WITH_PLURAL, *(f"{unit}s" for unit in _UNITS_WITH_PLURAL)]
UNITS += (
    "inch inches foot feet percent yen mm cm km mg kg ml mph kph % $ € £ ¥ ₹ °".split()
)
SHORT_UNITS = "s sec min h hr m ft yd mi g oz lb lbs l gal usd eur".split()

# Common English sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    after all an and as at before but by calculate during each every find for from given he her his how if in is it its
    of on she so that the their then there these they this to we what when where which while who why with you
""".split()


class SlotType(IntEnum):
    """The type of a token in a template."""

    LITERAL = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


_BETWEEN, _LETTER, _DIGIT, _ALONE = range(4)


def _classify_character(char: str) -> int:
    """Return the character class. Currency symbols, unit symbols, kana and CJK ideographs are standalone tokens."""
    category = unicodedata.category(char)
    if (
        category == "Sc"
        or char in "%°"
        or category == "Lo"
        and 0x3040 <= ord(char) <= 0x9FFF
    ):
        return _ALONE
    if category == "Nd":
        return _DIGIT
    return _LETTER if category[0] in "LM" or category == "Cs" else _BETWEEN


# Lookup tables indexed by UTF-16 code unit.
_CHARACTERS = [chr(code_unit) for code_unit in range(2**16)]
_CLASS = np.array([_classify_character(char) for char in _CHARACTERS], np.uint8)
_LOWER_CASE = np.array([ord(char.lower()[0]) for char in _CHARACTERS], "<u2")
_IS_LOWER = np.array([char.islower() for char in _CHARACTERS])


class Tokens:
    """Word, number and symbol tokens of a text batch. The hashed `values` ignore case, Unicode form and punctuation."""

    def __init__(self, texts: list[str]):
        normalised = (
            unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
        )
        encoded = [f" {text} ".encode("utf-16-le") for text in normalised]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        classes = _CLASS.take(code_units)
        lowercased = _LOWER_CASE.take(code_units)
        separators = np.flatnonzero((code_units == ord(".")) | (code_units == ord(",")))
        classes[
            separators[
                (classes[separators - 1] == _DIGIT)
                & (classes[separators + 1] == _DIGIT)
            ]
        ] = _DIGIT
        is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _ALONE)
        starts = np.flatnonzero(is_boundary & (classes[1:] != _BETWEEN)) + 1
        ends = np.flatnonzero(is_boundary & (classes[:-1] != _BETWEEN)) + 1

        self.values = hash_spans(lowercased.view(np.uint8), 2 * starts, 2 * ends)
        self.offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) // 2 for text in encoded])
        )
        self.is_digits = classes[starts] == _DIGIT
        self.is_capitalised = (
            code_units[starts] != lowercased[starts]
        ) & _IS_LOWER.take(code_units[starts + 1])


class _WordList:
    """A small vocabulary for bulk token matching, prefiltered by a lookup table of the hashes' low bits."""

    def __init__(self, words: list[str]):
        self.values = np.sort(Tokens(words).values)
        self.low_bits = np.zeros(2**16, bool)
        self.low_bits[self.values.astype(np.uint16)] = True

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self.low_bits.take(hashes.astype(np.uint16)))
        return candidates[
            self.values.take(
                np.searchsorted(self.values, hashes[candidates]), mode="clip"
            )
            == hashes[candidates]
        ]


_NUMBER_WORDS, _UNITS, _SHORT_UNITS, _STARTERS = map(
    _WordList, (NUMBER_WORDS, UNITS, SHORT_UNITS, SENTENCE_STARTERS)
)
_PLACEHOLDERS = mix_bits(np.arange(len(SlotType)))


def classify_slots(tokens: Tokens) -> np.ndarray:
    """Return the `SlotType` of each token. Any capitalised word that is not in a word list counts as a name."""
    slot_types = tokens.is_capitalised * np.uint8(SlotType.NAME)
    slot_types[_STARTERS.places_in(tokens.values)] = SlotType.LITERAL
    slot_types[tokens.is_digits] = SlotType.NUMBER
    slot_types[_NUMBER_WORDS.places_in(tokens.values)] = SlotType.NUMBER
    slot_types[_UNITS.places_in(tokens.values)] = SlotType.UNIT
    follows_number = np.concatenate([[False], slot_types == SlotType.NUMBER])
    follows_number[tokens.offsets] = False
    short_unit_indices = _SHORT_UNITS.places_in(tokens.values)
    slot_types[short_unit_indices[follows_number[short_unit_indices]]] = SlotType.UNIT
    return slot_types


def canonicalise_tokens(tokens: Tokens, slot_types: np.ndarray) -> np.ndarray:
    """Return the token hashes with each non-literal token replaced by the placeholder for its slot type."""
    return np.where(
        slot_types == SlotType.LITERAL, tokens.values, _PLACEHOLDERS.take(slot_types)
    )
