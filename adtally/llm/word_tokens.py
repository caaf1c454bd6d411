"""Token ids of texts under a lower-casing word tokenizer, word by word.

The tokenizer drops white space, so a text's ids are those of its words in
turn.  Words repeat, and most share their letters with other words, so ids are
kept per word and per run of letters; only new runs reach the tokenizer.
"""

from __future__ import annotations

import hashlib
from array import array
from unicodedata import is_normalized

import regex

#: Words, and runs of letters, kept at a time; beyond it the store starts anew.
KEPT = 900_000
_RUNS = regex.compile(r"\p{L}+|\P{L}+")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level models use for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(other)}


class _Kept(dict):
    """Values by key, made when first asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        value = self[key] = self.make(key)
        return value


class WordTokens:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids, without special tokens added."""

    _shared: dict[str, WordTokens] = {}

    @classmethod
    def shared(cls, definition: str) -> WordTokens:
        """One encoder per Python worker, so that later tasks find the words of earlier ones."""
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        return cls._shared[key]

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.words = _Kept(self._word)
        self.runs = _Kept(self._run)

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        return b"".join(map(self.words.__getitem__, words))

    def _full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii():
            lower = text.lower()
        elif text == text.lower() and is_normalized("NFC", text):
            lower = text
        else:
            return self._full(text)
        if lower.isalpha():
            return self.runs[lower]
        if "'" in text or any(s in text for s in self.special):  # split by rules of their own
            return self._full(text)
        return b"".join(map(self.runs.__getitem__, _RUNS.findall(lower)))

    def _run(self, run: str) -> bytes:
        if not run.isalpha():
            return self._full(run)
        model = self.tokenizer.model
        return array("I", [t.id for t in model.tokenize(run.encode().decode("latin-1").translate(self.letters))]).tobytes()
