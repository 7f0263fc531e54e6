"""Token ids of texts, with the ids of words seen before kept at hand."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

#: Words whose ids a task remembers.
KNOWN_WORDS = 500_000


# Byte-level vocabularies write bytes that aren't printable as the characters from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: chr(256 + k) for k, byte in enumerate(_UNPRINTABLE)}


class _KnownWords(dict):
    """The ids of words as bytes, found on first use."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # Whether the model gets a lower-case word's bytes as they are, so that all steps before it can be left out.
        self.plain_bytes = all(self._of_letters(w) == self._of_any(w) for w in ("straße", "día", "naïveté", "tokens"))

    def _of_any(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _of_letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].lower().isalnum():  # a token of its own; İ gets a mark that would join it
            return self[word[:-1]] + self[word[-1]]
        if len(self) >= KNOWN_WORDS:
            self.clear()
        direct = self.plain_bytes and word.isalpha() and word == word.lower() and _is_latin(word)
        ids = self[word] = array("i", self._of_letters(word) if direct else self._of_any(word)).tobytes()
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, and whose tokens span no white space.

    Such a tokenizer also parts a word from a full stop or comma after it, and
    gives the same ids for a text as for its words one by one, so each distinct
    word is encoded once.  With ``plain``, the names of special tokens in a text
    are ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = plain
        self.known = _KnownWords(tokenizer)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as 32-bit numbers; none for NULL."""
        text = (text or "").replace("\n", " ")
        if "<|" not in text and _is_latin(text):
            text = text.lower()
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.split(" "))), np.int32)


@lru_cache(maxsize=2)
def word_encoder(definition: str, plain: bool = False) -> WordEncoder:
    """An encoder whose known words also serve the next tasks of the same worker."""
    return WordEncoder(definition, plain)


def _is_latin(text: str) -> bool:
    """Whether lower-casing can't depend on neighbouring characters."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True
