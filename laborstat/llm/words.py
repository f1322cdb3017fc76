"""Cutting text into the pieces that a byte-level tokenizer treats one by one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex

# The split pattern of the public byte-level BPE vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Blanks and line ends with the word that follows them: no piece crosses these cuts.
_WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
_PART_CHARS = 1 << 20


def parts(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut where a word ends."""
    start = 0
    while len(text) - start > _PART_CHARS:
        cut = _WORD_END.search(text, start + _PART_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class WordMemo(dict):
    """Remembers the value of each word, computed from its pieces.

    Most words of a corpus are repeats, so most lookups are a dictionary hit.
    It forgets everything once it holds `limit` words, which bounds its memory.
    """

    def __init__(self, value: Callable[[list[str]], object], limit: int = 500_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, word: str):
        letters = word[0] == " " and word[1:].isalpha()  # most words: one piece, no need for the pattern
        found = self.value([word] if letters else PIECE.findall(word))
        if len(self) >= self.limit:
            self.clear()
        self[word] = found
        return found

    def values_of(self, text: str) -> Iterator:
        """The values of the text's words in order."""
        if any(blank in text for blank in _OTHER_BLANKS):  # rarer kinds of blanks: let the pattern see them in their context
            return iter([self.value(PIECE.findall(text))])
        return map(self.__getitem__, _WORD.findall(text))
