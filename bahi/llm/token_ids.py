"""Token ids of whole texts with the ``tokenizers`` library, each word encoded once.

Byte-pair merges never cross the pieces into which a tokenizer first splits a text. Texts are
therefore cut at spaces and line ends where such a piece surely ends, and the ids of earlier
words are remembered. The library gets texts that cannot be cut as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# In a run of white space only the last space can begin a word; a cut before another one, or
# before the last character of a text, could part a piece.
_INSIDE_SPACES = re.compile(r"\s (?=\s|\Z)")
# One or two line ends are pieces of their own, unless other white space touches them or the text ends after two.
_INSIDE_LINE_ENDS = re.compile(r"\n(?:(?<=[^\S\n]\n)|[^\S\n ]|\n(?:\s|\Z))")
# A word that a tokenizer splits into letters (with the space before them) and marks.
_LETTERS_MARKS = re.compile(r"( ?[^\W\d_]+)([^\w\s]*)")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class _Words(dict):
    """Ids of words, found when a word is first asked for and kept while there is room."""

    def __init__(self, learn, remember: int):
        super().__init__({"": b""})
        self.learn, self.remember = learn, remember

    def __missing__(self, word: str) -> bytes:
        ids = self.learn(word)
        if len(self) <= self.remember and len(word) <= 64:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to ids (bytes of ``dtype``), equal to encoding each whole text.

    ``keeps_space`` tells whether the tokenizer turns white space into ids. ``remember`` bounds
    the number of remembered words; beyond it new words are encoded each time they occur.
    """

    def __init__(self, path: str, remember: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        # Each access to these makes a new object.
        self.merges, self.normalizer = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        # The library looks for these in a whole text before anything else.
        self.named = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.keeps_space = bool(self._ids("\n"))
        self.letters = _byte_letters()
        self.marks: dict[str, bytes] = {}  # short runs of punctuation, of which there are few
        self.known = _Words(self._learn, remember)

    def _ids(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _words(self, text: str) -> list[str] | None:
        """The text cut into words; None if it must stay whole."""
        for name in self.named:
            if name in text:
                return None
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        if "\0" in text or _INSIDE_SPACES.search(text):
            return None
        if not _INSIDE_LINE_ENDS.search(text):
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, word: str) -> bytes:
        """Ids of a new word: letters followed by marks straight from the merges, others from the library."""
        plain = word if self.normalizer is None else self.normalizer.normalize_str(word).strip(" ")
        letters, marks = plain, ""
        if not plain.removeprefix(" ").isalpha():
            parts = _LETTERS_MARKS.fullmatch(plain)
            if parts is None or len(parts[2]) > 8 or not parts[1].removeprefix(" ").isalpha():
                return self._ids(word)
            letters, marks = parts.groups()
        if marks and self.normalizer is None:
            ids = self.known[letters]
        else:
            merged = self.merges(letters.encode().decode("latin-1").translate(self.letters))
            ids = self._pack([token.id for token in merged])
        if not marks:
            return ids
        if marks not in self.marks:
            self.marks[marks] = self._ids(marks)
        return ids + self.marks[marks]

    def encode(self, texts: list[str | None]):
        """Yield the ids of each text; a null text has none."""
        for text in texts:
            words = self._words(text or "")
            yield self._ids(text) if words is None else b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=4)
def word_encoder(path: str, remember: int = 1_500_000) -> WordEncoder:
    """One encoder for each file and Python process, shared by the tasks that run in it."""
    return WordEncoder(path, remember)
