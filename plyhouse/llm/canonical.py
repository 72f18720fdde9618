"""Normalize texts into templates: lowercase terms, with numbers, names and units replaced by typed placeholders.

``Mia runs 12.5 km`` and ``Jean Luc runs three miles`` both normalize to NAME runs NUMBER UNIT. Term types are
context-independent, so a passage has the same template wherever it appears. They are case-sensitive, however,
so each text also has a plain, case-insensitive representation without placeholder slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plyhouse.llm import arrays
from plyhouse.llm.words import DIGIT, SIGN, TermReader, Terms

LITERAL, NUMBER, NAME, UNIT = range(4)

# Slots more than this many terms apart are not compared.
MAX_BACKREF_DISTANCE = 61

# Each list has English, German, French and Spanish words, in that order. Numbers that are also articles are excluded.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen
    zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig dreißig hundert tausend
    deux trois quatre cinq sept huit neuf dix onze douze vingt trente mille
    dos tres cuatro cinco seis siete ocho nueve diez doce veinte treinta cien mil"""

# Units of length, mass, volume, time, speed, currency and proportion.
UNIT_WORDS = """mm cm m km ft meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet yard yards mile miles mg g kg lb lbs oz gram grams kilogram kilograms ounce ounces
    pound pounds ton tons ml l liter liters litre litres gallon gallons cup cups ms second seconds minute minutes hour
    hours day days week weeks month months year years mph kph cent cents dollar dollars euro euros yen percent degree
    degrees
    meilen gramm kilogramm sekunden minuten stunde stunden tage wochen monate jahre prozent
    mètres kilomètres grammes kilos secondes heure heures jour jours semaines mois ans
    metros kilómetros millas gramos litros segundos minutos hora horas día días semanas meses años"""

# Words that are often capitalized at the start of a sentence and must not be classified as names.
SENTENCE_OPENERS = """a after all an and are as assume at before but by calculate can choose compute consider determine
    did do does during each every explain find for from given he her his how i if in is it its let of on she so solve
    some suppose that the their then there these they this to was we what when where which while who why with write
    you
    dann das der die ein eine er sie welche wenn wer wie
    combien elle il la le les puis quel quelle si un une
    cuál cuántas cuántos el ella las los luego qué una"""


@dataclass(frozen=True)
class Templates:
    """The templates of a batch of texts, stored as flat arrays.

    Each position has a ``template`` entry (a word hash or a placeholder), a value hash, a type and a character span
    relative to the start of its text. Text ``i`` occupies positions ``offsets[i]:offsets[i + 1]``.
    In the plain representation, ``line_edges`` holds the positions where a line starts or a text ends.
    """

    template: np.ndarray
    values: np.ndarray
    types: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    line_edges: np.ndarray

    def echoes(self) -> np.ndarray:
        """Return a backreference bitmask for each position.

        For a slot, bit ``d`` is set if the slot ``d`` positions earlier has the same value. Bit 0 marks a name.
        Two passages with the same template repeat values in the same slots if and only if these bits agree within
        the passages (parameterized matching, based on Baker, STOC 1993).
        """
        slots = np.flatnonzero(self.types != LITERAL)
        slots = slots[np.argsort(self.values[slots], kind="stable")]
        max_distances = np.minimum(
            slots - self.offsets[np.searchsorted(self.offsets, slots, "right") - 1],
            MAX_BACKREF_DISTANCE,
        )
        backrefs = (self.types == NAME).astype(np.int64)
        values = self.values[slots]
        later = np.arange(1, len(slots))
        earlier = np.arange(len(slots) - 1)
        while len(later):
            distances = slots[later] - slots[earlier]
            is_backref = (
                (earlier >= 0)
                & (values[later] == values[earlier])
                & (distances <= max_distances[later])
            )
            later = later[is_backref]
            earlier = earlier[is_backref] - 1
            backrefs[slots[later]] |= 1 << distances[is_backref]
        return backrefs


class TemplateReader:
    """Parses texts into templates.

    Digits and number words map to NUMBER, listed units and signs to UNIT, and other capitalized terms to NAME,
    unless they are listed in ``non_names``.
    """

    def __init__(
        self,
        numbers: str = NUMBER_WORDS,
        units: str = UNIT_WORDS,
        non_names: str = SENTENCE_OPENERS,
    ):
        self._terms = TermReader()
        lexicon = self._terms.read(
            words.encode() for words in (numbers, units, non_names)
        )
        self._listed = pa.array(lexicon.hashes)
        self._listed_types = np.repeat(
            [NUMBER, UNIT, LITERAL], np.diff(lexicon.offsets)
        )

    def read(self, texts: Iterable[bytes]) -> tuple[Templates, Templates]:
        """Return the placeholder and plain representations of the texts."""
        terms = self._terms.read(texts)
        return self._with_slots(terms), self._plain(terms)

    @staticmethod
    def _plain(terms: Terms) -> Templates:
        text_starts = np.repeat(terms.bounds[:-1], np.diff(terms.offsets))
        literal_types = np.zeros(len(terms.hashes), np.uint8)
        starts = terms.starts - text_starts
        ends = terms.ends - text_starts
        newlines = np.flatnonzero(terms.lowered.view("<u2") == ord("\n"))
        line_edges = np.union1d(np.searchsorted(terms.starts, newlines), terms.offsets)
        return Templates(
            terms.hashes,
            terms.hashes,
            literal_types,
            starts,
            ends,
            terms.offsets,
            line_edges,
        )

    def _with_slots(self, terms: Terms) -> Templates:
        types = terms.capitalised * np.uint8(NAME)
        lexicon_indices = (
            pc.index_in(terms.hashes, self._listed).fill_null(-1).to_numpy()
        )
        lexicon_hits = np.flatnonzero(lexicon_indices >= 0)
        types[lexicon_hits] = self._listed_types[lexicon_indices[lexicon_hits]]
        types[terms.kinds == DIGIT], types[terms.kinds == SIGN] = NUMBER, UNIT

        # Merge terms of the same placeholder type into one slot if at most one character apart: 1,250.5 or Jean-Luc.
        is_boundary = np.r_[arrays.changes(types) | (types == LITERAL), True]
        is_boundary[1:-1] |= terms.starts[1:] - terms.ends[:-1] > 1
        is_boundary[terms.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        group_starts = boundaries[:-1]
        offsets = np.searchsorted(boundaries, terms.offsets)
        values = terms.hashes[group_starts]
        continuations = np.flatnonzero(~is_boundary)
        slots = np.searchsorted(group_starts, continuations) - 1
        np.add.at(
            values,
            slots,
            arrays.mix64(
                terms.hashes[continuations]
                + (continuations - group_starts[slots]).astype(np.uint64)
            ),
        )

        types = types[group_starts]
        text_starts = np.repeat(terms.bounds[:-1], np.diff(offsets))
        starts = terms.starts[group_starts] - text_starts
        ends = terms.ends[boundaries[1:] - 1] - text_starts
        return Templates(
            np.where(types == LITERAL, values, types),
            values,
            types,
            starts,
            ends,
            offsets,
            offsets[:0],
        )
