"""Token ids of whole texts with a public tokenizer file, encoding each distinct word once per task."""

from __future__ import annotations

import re
from array import array

#: Distinct words that are remembered before a text starts anew; this bounds the memory.
REMEMBERED = 500_000
#: Control characters that Python takes for white space and tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Where a word meets ASCII punctuation behind it: tokenizers part the two, so they can be encoded apart.
_BEHIND = re.compile(r"""([!"#$%&'()*+,./:;<=>?@^`{|}~\\\[\]-]+)(?=\s|$)""")


class _WordIds(dict):
    """Ids by word, encoded when first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.model, self.normalizer, self.splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # one piece, as it is
            pieces = [word]
        else:
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word) if self.normalizer else word)]
        found = self[word] = array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()
        return found


class WordTokenizer:
    """Encodes a text as the ids of its words one after the other.

    This equals encoding the whole text if the tokenizer lower-cases it, and splits at white space and drops it, so
    that no token spans two words. Another kind of tokenizer file is refused.
    """

    PROBE = "It's  one-two\tthree,\nÉté 42nd ÎLE: don't!!  x² naïve"

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.encode_special_tokens = True  # text that spells a special token stays text
        self.words = _WordIds(self.tokenizer)
        if self.encode(self.PROBE) != self._whole(self.PROBE):
            raise ValueError("this tokenizer heeds white space or case; its texts can't be encoded by word")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if _SEPARATORS.search(text):
            return self._whole(text)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
        return b"".join(map(self.words.__getitem__, _BEHIND.sub(r" \1", lower).split()))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
