"""Dense features for toxicity scoring, and the lexicon used by the term-based features."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from lastword.llm.words import Words, code_points, word_characters

# Predefined abusive words, by category. All other terms are learned from the labelled texts.
SEED_WORDS = {
    "insult": "coward creep dumb fool idiot idiots imbecile jerk liar loser moron morons stupid",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "choke hurt kill murder punch stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes"
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = dict(zip("013457@$", "oieastas"))

# Prefix lengths used to stem longer words, so that unseen inflections also match.
STEM_LENGTHS = (3, 4, 5, 7)
# Log-likelihood ratio thresholds for grades 1, 2, 3 and 4 of a learned term.
EVIDENCE_THRESHOLDS = (6.0, 10.0, 25.0, 100.0)
NEARBY_WORDS = 4
PASSAGE_WORDS = 50

GRADES = range(1, len(EVIDENCE_THRESHOLDS) + 1)
FEATURES = (
    *(f"{category}_density" for category in SEED_WORDS),
    *(f"grade_{grade}_density" for grade in GRADES),
    "abusive_words",
    "worst_passage",
    "second_person_density",
    "addressed_density",
    "second_person_proximity",
    "capitals_rate",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_rate",
    "masked_rate",
    "stretched_rate",
    "spaced_out_rate",
)

_LETTER, _CAPITAL, _SIGN, _MASK = 1, 2, 4, 8
_PREFILTER_BITS = 20


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, each graded by the strength of its evidence of toxicity."""

    terms: np.ndarray
    grades: np.ndarray

    @classmethod
    def learn(
        cls, terms: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray, prior: float
    ):
        """Select terms that occur mostly in toxic texts, significantly above the `prior` rate."""
        p_toxic = (n_toxic + 0.01 * prior) / (n_toxic + n_clean + 0.01)
        llr = n_toxic * np.log(p_toxic / prior) + n_clean * np.log(
            (1 - p_toxic) / (1 - prior)
        )
        grades = np.searchsorted(EVIDENCE_THRESHOLDS, llr) * (
            p_toxic >= (2 + prior) / 3
        )
        order = np.argsort(terms[grades > 0])
        return cls(terms[grades > 0][order], grades[grades > 0][order].astype(np.int8))

    def grade(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each term's grade, or 0. A prefilter on the high bits avoids most searches."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> 64 - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(
            prefilter.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
        )
        indices = self.terms.searchsorted(hashes[candidates], "right") - 1
        grades = np.zeros(len(hashes), np.int8)
        grades[candidates] = self.grades[indices] * (
            self.terms[indices] == hashes[candidates]
        )
        return grades


class TextBatch:
    """A batch of tokenized texts, with leetspeak normalized to letters."""

    def __init__(self, texts: list[str]):
        self._points, self._bounds = code_points(texts)
        self._classes = _character_classes().take(self._points)
        chars = word_characters().take(self._points)
        mask_indices = np.flatnonzero(self._classes & _MASK)
        mask_indices = mask_indices[
            self._classes[mask_indices + 1] & (_LETTER | _MASK) != 0
        ]
        self._masks = mask_indices[chars[mask_indices + 1] != 0]
        for leet_char, letter in LEETSPEAK_MAP.items():
            chars[self._masks[self._points[self._masks] == ord(leet_char)]] = ord(
                letter
            )
        self._words = Words(chars, self._bounds)
        self._text_of_word = np.repeat(
            np.arange(len(texts)), np.diff(self._words.bounds)
        )
        lengths = self._words.ends - self._words.starts
        stems = [
            ~self._words.hashes(length) * (lengths > length) for length in STEM_LENGTHS
        ]
        self.terms = [self._words.hashes(), *stems]

    def term_uses(self) -> np.ndarray:
        """Return word and stem hashes, deduplicating words per text so that repeats count once."""
        dedup_keys = self.terms[0] + self._text_of_word.view(np.uint64)
        _, first_indices = np.unique(dedup_keys, return_index=True)
        hashes = np.concatenate([terms[first_indices] for terms in self.terms])
        return hashes[hashes != 0]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return the feature matrix, with one row per text and one column per name in FEATURES."""
        seeds = [
            _lexicon_from_words(words).grade(self.terms[0])
            for words in SEED_WORDS.values()
        ]
        grades = np.maximum.reduce([*seeds, *map(lexicon.grade, self.terms)])
        word_flags = [*seeds, *(grades >= grade for grade in GRADES)]
        abusive = np.flatnonzero(grades >= 2)
        return np.column_stack(
            [
                *(
                    self._per_word(self._count_words(np.flatnonzero(flags)))
                    for flags in word_flags
                ),
                self._count_words(abusive),
                self._worst_passage(abusive),
                *self._second_person(abusive),
                *self._capitals_and_punctuation(),
                *self._obfuscation(),
            ]
        )

    def _worst_passage(self, abusive: np.ndarray) -> np.ndarray:
        """Return the peak abusive-word count per PASSAGE_WORDS window, undiluted by text length."""
        text_ids = self._text_of_word[abusive]
        ends = np.minimum(abusive + PASSAGE_WORDS, self._words.bounds[text_ids + 1])
        max_counts = np.zeros(len(self._bounds) - 1)
        np.maximum.at(
            max_counts, text_ids, abusive.searchsorted(ends) - np.arange(len(abusive))
        )
        return max_counts

    def _second_person(self, abusive: np.ndarray) -> list[np.ndarray]:
        pronouns = np.flatnonzero(
            _lexicon_from_words(SECOND_PERSON).grade(self.terms[0])
        )
        text_ids = self._text_of_word[abusive]
        min_gaps = np.full(len(abusive), np.inf)
        next_indices = pronouns.searchsorted(abusive)
        for neighbor_indices in (
            (next_indices - 1, next_indices) if len(pronouns) else ()
        ):
            pronoun = pronouns.take(neighbor_indices, mode="clip")
            gap = np.where(
                self._text_of_word[pronoun] == text_ids, abs(pronoun - abusive), np.inf
            )
            min_gaps = np.minimum(min_gaps, gap.clip(1))
        proximity = np.bincount(text_ids, 1 / min_gaps, len(self._bounds) - 1)
        return [
            self._per_word(self._count_words(pronouns)),
            self._per_word(self._count_words(abusive[min_gaps <= NEARBY_WORDS])),
            proximity / self._count_words(abusive).clip(1),
        ]

    def _capitals_and_punctuation(self) -> list[np.ndarray]:
        is_upper = self._classes & _CAPITAL != 0
        starts = self._words.starts
        uppercase_words = np.flatnonzero(is_upper[starts] & is_upper[starts + 1])
        text_lengths = np.diff(self._bounds)
        return [
            self._count_characters(is_upper) / text_lengths,
            self._per_word(self._count_words(uppercase_words)),
            self._count_characters(self._points == ord("!")) / text_lengths,
            self._count_characters(self._classes & _SIGN != 0) / text_lengths,
        ]

    def _obfuscation(self) -> list[np.ndarray]:
        """Return per-word rates of obfuscations like "st*pid", "stuuupid" and "s t u p i d"."""
        in_word_masks = self._masks[self._classes[self._masks - 1] & _LETTER != 0]
        is_repeat = (self._points[1:] == self._points[:-1]) & (
            self._classes[1:] & _LETTER != 0
        )
        one_char = self._words.ends - self._words.starts == 1
        same_text = self._text_of_word[2:] == self._text_of_word[:-2]
        spaced_out = np.flatnonzero(
            one_char[:-2] & one_char[1:-1] & one_char[2:] & same_text
        )
        return [
            self._per_word(np.diff(in_word_masks.searchsorted(self._bounds))),
            self._per_word(self._count_characters(is_repeat[1:] & is_repeat[:-1])),
            self._per_word(self._count_words(spaced_out)),
        ]

    def _count_words(self, sorted_indices: np.ndarray) -> np.ndarray:
        return np.diff(sorted_indices.searchsorted(self._words.bounds))

    def _count_characters(self, is_match: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(is_match).searchsorted(self._bounds))

    def _per_word(self, counts: np.ndarray) -> np.ndarray:
        return counts / np.diff(self._words.bounds).clip(1)


@cache
def _lexicon_from_words(words: str) -> Lexicon:
    terms = np.unique(TextBatch([words]).terms[0])
    return Lexicon(terms, np.full(len(terms), GRADES[-1], np.int8))


@cache
def _character_classes() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    category_flags = {"L": _LETTER, "P": _SIGN, "S": _SIGN}
    table[:0x20000] = [
        category_flags.get(unicodedata.category(char)[0], 0) | _CAPITAL * char.isupper()
        for char in map(chr, range(0x20000))
    ]
    table[[ord(char) for char in [*LEETSPEAK_MAP, *"*#!"]]] |= _MASK
    return table
