"""Normalise a batch of texts into one code point array, with a mapping to the original offsets."""

import sys
from collections.abc import Callable

import numpy as np

SPACE = ord(" ")

_UNSEEN = sys.maxunicode + 1
_DROPPED = sys.maxunicode + 2


class Alphabet:
    """Maps each character to a single character (a space for word separators) or drops it.

    `rule` is called once per distinct character encountered, and the result is cached.
    """

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule
        self._table = None

    def __reduce__(self):
        return Alphabet, (self._rule,)

    def translate(self, codes: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        mapped = self._table.take(codes)
        unseen = np.unique(codes[mapped == _UNSEEN])
        for code in unseen.tolist():
            replacement = self._rule(chr(code))
            self._table[code] = ord(replacement[0]) if replacement else _DROPPED
        return self._table.take(codes) if len(unseen) else mapped


class NormalisedTexts:
    """Texts normalised with an `Alphabet` and concatenated after one leading space.

    Text `i` is `codes[bounds[i]:bounds[i + 1]]`, where every word is followed by one space.
    """

    def __init__(self, texts: list[str], alphabet: Alphabet):
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        codes = alphabet.translate(np.frombuffer(joined, "<u4"))
        retained_idx = (
            np.flatnonzero(codes != _DROPPED) if codes.max() == _DROPPED else None
        )
        if retained_idx is not None:
            codes = codes[retained_idx]
        in_word = codes != SPACE
        output_idx = np.flatnonzero(
            np.concatenate([[True], in_word[1:] | in_word[:-1]])
        )

        self.codes = codes[output_idx]
        self._origin = output_idx if retained_idx is None else retained_idx[output_idx]
        self._text_origin = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._origin, self._text_origin)

    def string(self) -> str:
        """Decode `codes` to a string."""
        return self.codes.astype("<u4").tobytes().decode("utf-32-le")

    def strings(self) -> list[str]:
        """Return each normalised text without its trailing space."""
        joined = self.string()
        return [
            joined[start : end - 1] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position in `codes`."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def original(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in `codes` to its code point offset in the original text."""
        return self._origin[positions] - self._text_origin[self.text_of(positions)]
