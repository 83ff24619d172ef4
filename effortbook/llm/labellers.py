"""Weak supervision for text quality: cheap, overlapping labelling functions and a model of their accuracies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effortbook.llm.arrays import texts_to_buffers, logistic, concat_ranges, row_sums
from effortbook.llm.words import Words, shingle_sets

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character classes. All non-ASCII bytes are treated as lowercase letters.
SYMBOL, LOWER, UPPER, DIGIT, STOP, PAUSE, NOTHING = range(7)
_CHARS_BY_CLASS = {
    LOWER: ascii_lowercase,
    UPPER: ascii_uppercase,
    DIGIT: digits,
    STOP: ".?!",
    PAUSE: ",;:'\"()-",
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in _CHARS_BY_CLASS.items()
                if chr(byte) in chars
            ),
            SYMBOL,
        )
        for byte in range(128)
    ]
    + [LOWER] * 128,
    np.uint8,
)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on "
    "der die das und ist nicht den zu mit von ein auf "
    "le la les de des et un une du que pour dans "
    "el los las y en por con del se una es"
).split()


@dataclass(frozen=True)
class WordTraits:
    """Per-word features for a batch of texts: lowercased hash, leading and trailing byte classes, and a repeat flag."""

    offsets: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    second: np.ndarray
    last_but_one: np.ndarray
    last: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordTraits":
        """Extract word features from `texts`. `echoes` flags words that repeat one of the previous two."""
        words = Words.of(pc.ascii_lower(texts))
        data = texts_to_buffers(texts)[0]
        starts = words.starts
        ends = words.ends
        hashes = words.hashes()
        first, second, penultimate, last = (
            _CHAR_CLASS_BY_BYTE.take(data.take(idx, mode="clip"))
            for idx in (starts, starts + 1, ends - 2, ends - 1)
        )
        second[ends - starts < 2] = penultimate[ends - starts < 2] = NOTHING
        position = concat_ranges(0, np.diff(words.offsets))
        is_repeat = (hashes == np.roll(hashes, 1)) & (position >= 1) | (
            hashes == np.roll(hashes, 2)
        ) & (position >= 2)
        return cls(words.offsets, hashes, first, second, penultimate, last, is_repeat)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`."""
        return row_sums(mask, self.offsets) / np.maximum(self.counts, 1)


def symbol_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of words that start or end with a symbol, or end in multiple sentence terminators."""
    multiple_terminators = (words.last == STOP) & (words.last_but_one == STOP)
    return words.share(
        (words.first == SYMBOL) | (words.last == SYMBOL) | multiple_terminators
    )


def plain_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of words that are not repeats and end in lowercase, ignoring one punctuation mark."""
    punctuated = (words.last_but_one == LOWER) & (words.last >= STOP)
    return words.share(((words.last == LOWER) | punctuated) & ~words.echoes)


def shouting_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of words that start with two uppercase letters."""
    return words.share((words.first == UPPER) & (words.second == UPPER))


def echo_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of words that repeat one of the previous two, as in keyword stuffing or menu separators."""
    return words.share(words.echoes)


def sentence_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of words that are capitalised and follow the end of a sentence."""
    ends_sentence = (words.last == STOP) & (words.last_but_one == LOWER)
    starts_sentence = np.roll(np.append(ends_sentence, False), 1)
    starts_sentence[words.offsets] = False
    return words.share(starts_sentence[:-1] & (words.first == UPPER) & ~words.echoes)


def function_word_share(words: WordTraits) -> np.ndarray:
    """Return the fraction of function words (articles, prepositions, etc.), which lists and tables lack."""
    is_function_word = pc.is_in(
        words.hashes, pa.array(Words.of(pa.array(FUNCTION_WORDS)).hashes())
    )
    return words.share(is_function_word.to_numpy(zero_copy_only=False) & ~words.echoes)


def phrase_variety(words: WordTraits) -> np.ndarray:
    """Return the ratio of distinct to total word trigrams."""
    return np.diff(shingle_sets(words.hashes, words.offsets, 3)[1]) / np.maximum(
        words.counts - 2, 1
    )


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes GOOD or BAD when `measure` reaches the `good` or `bad` threshold.

    It abstains between the two thresholds, and on texts with fewer than `min_words` words.
    """

    measure: Callable[[WordTraits], np.ndarray]
    good: float
    bad: float
    min_words: int = 5

    def vote(self, words: WordTraits) -> np.ndarray:
        """Return GOOD, BAD or ABSTAIN for each text."""
        scaled_score = (self.measure(words) - self.bad) / (self.good - self.bad)
        conditions = [
            words.counts < self.min_words,
            scaled_score >= 1,
            scaled_score <= 0,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN).astype(np.int8)


LABELLERS = (
    Labeller(symbol_share, good=0.03, bad=0.2),
    Labeller(plain_share, good=0.85, bad=0.65),
    Labeller(shouting_share, good=0.05, bad=0.35),
    Labeller(echo_share, good=0.06, bad=0.25, min_words=10),
    Labeller(sentence_share, good=0.025, bad=0.012, min_words=60),
    Labeller(function_word_share, good=0.1, bad=0.04, min_words=30),
    Labeller(phrase_variety, good=0.85, bad=0.5, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's per-class accuracy when it does not abstain."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of `votes`. Abstentions are ignored."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: float = 0.8,
    prior_votes: float = 10,
) -> LabelModel:
    """Estimate labeller accuracies by expectation-maximisation, from distinct rows of `votes` and their `counts`.

    Uses the Dawid-Skene model, in which labeller errors are independent given the true class. Each labeller
    starts with `prior_votes` pseudo-votes at `prior_accuracy`. This breaks the symmetry between the classes
    and keeps the estimate defined for a single-class or empty corpus.
    """

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        total_votes = weights @ (votes != ABSTAIN) + prior_votes
        return (weights @ (votes == label) + prior_accuracy * prior_votes) / total_votes

    initial_accuracies = np.full(votes.shape[1], prior_accuracy)
    model = LabelModel(0.5, initial_accuracies, initial_accuracies)
    for _ in range(500):
        p_good = model.posterior(votes)
        prior = (counts @ p_good + 1) / (counts.sum() + 2)
        model = LabelModel(
            prior,
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        if np.allclose(model.posterior(votes), p_good, rtol=0, atol=1e-9):
            break
    return model
