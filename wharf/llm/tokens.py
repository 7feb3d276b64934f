"""Token ids of whole texts, word by word."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

#: Words whose ids a task remembers.
REMEMBERED = 500_000
#: Words of Latin letters, with a full stop or comma at most, that need no general handling.
PLAIN_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,]?)")
#: Byte-level alphabet: bytes that are printable signs stand for themselves, the others are numbered from 256.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_SIGNS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit integers.

    For tokenizers that lower-case, drop white space and never join words, so
    a text's ids are those of its words in order.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.stops = {sign: pack(self.tokenizer.encode(sign, add_special_tokens=False).ids) for sign in ".,"}

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2]:
            ids = self[plain[1]] + self.stops[plain[2]]
        else:
            ids = pack([token.id for token in self.model.tokenize(word.lower().encode().decode("latin-1").translate(BYTE_SIGNS))])
        self[word] = ids
        return ids


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
