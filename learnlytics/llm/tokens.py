"""Token ids of whole texts, encoded word by word with a cache of words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from typing import TYPE_CHECKING
from unicodedata import is_normalized

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words that a Python worker keeps in each of two generations, of about 200 bytes each:
#: when the new one is full, it replaces the old one, so words in steady use stay.
CACHED_WORDS = 650_000


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file, to be sent to the executors with the task.

    Without a path: ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte, as a translation table."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Ids of words, encoded when first asked for; words in steady use outlive a full cache."""

    def __init__(self, tokenizer: Tokenizer, most: int) -> None:
        super().__init__()
        self.most = most
        self.encode, self.tokenize, self.older = tokenizer.encode, tokenizer.model.tokenize, {}
        self.symbols = _byte_symbols()

    def _ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Nothing to normalise or split: the vocabulary's merges alone give the ids.
            return array("I", [t.id for t in self.tokenize(word.decode("latin-1").translate(self.symbols))]).tobytes()
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
                # After an ASCII letter or digit, a full stop or comma is a token sequence of its own.
                ids = self[word[:-1]] + self[word[-1:]]
            else:
                ids = self._ids(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and lower-cases.

    Such a tokenizer treats every white-space-separated word alone, so the ids
    of a text are those of its words in a row and each word is encoded once.
    Ids are returned as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Texts that spell a special token hold ordinary characters, not that token.
        self.tokenizer.encode_special_tokens = True
        self.words = _Words(self.tokenizer, cached_words)

    def encode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        ids = self.words.__getitem__
        return [b"".join(map(ids, (text or b"").lower().split())) for text in texts]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of this Python worker: its cache serves all tasks that the worker runs."""
    return WordEncoder(tokenizer_json, cached_words)
