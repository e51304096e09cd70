"""Fast exact encoding with the tokenizers library.

The vocabularies used here never join text across the last space or line end
before a visible character.  A text can therefore be cut there into units, each unit
encoded once by the library, and the ids of repeated units looked up.
"""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer

UNIT_START = re.compile(r"(?=[\n ]\S)")
UNCOMMON = ("  ", " \n", "\n ", "\n\n")
#: A Latin word and the punctuation that ends it, which is always split from it.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]+)")


def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Uncommon(Exception):
    """A text has white space that the quick cut doesn't handle."""


class Units(dict):
    """Maps units to their packed ids, each read with ``lead`` before it.

    At ``limit`` units the map starts anew, which bounds a worker's memory.
    """

    def __init__(self, owner: UnitEncoder, lead: str, limit: int) -> None:
        super().__init__()
        self.owner, self.lead, self.limit = owner, lead, limit

    def __missing__(self, unit: str) -> bytes:
        ids = self.owner.ids(unit, self.lead)
        if len(unit) <= 64:  # long units hardly repeat
            if len(self) >= self.limit:
                self.clear()
            self[unit] = ids
        return ids


class UnitEncoder:
    """Encodes texts to little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, limit: int = 700_000) -> None:
        self.alone, self.spaced = Units(self, "", limit // 4), Units(self, " ", limit)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = byte_symbols()
        # Vocabularies with word ends drop white space and case; the others keep a space as part of a word.
        self.keeps_space = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0] != "a</w>"

    def _library(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, unit: str, lead: str) -> bytes:
        if unit.isalpha() and max(unit) <= "\xff":  # one plain Latin word
            word = lead + unit if self.keeps_space else unit.lower()
            return _packed([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))])
        if parts := WORD_AND_MARKS.fullmatch(unit):
            return (self.spaced if lead else self.alone)[parts[1]] + self.alone[parts[2]]
        if lead and unit[:1] == "\n" and not unit[1:2].isspace():  # the space before a line end was put there to cut the text
            return self.alone["\n"] + self.alone[unit[1:]]
        if lead and (not unit or unit[0].isspace()):
            raise Uncommon
        return self._library(lead + unit)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as the library gives them for it."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._library(text)
        if not any(pair in text for pair in UNCOMMON) and text[-1] not in " \n":
            first, *units = text.replace("\n", " \n").split(" ")
            try:
                return b"".join([self.alone[first], *map(self.spaced.__getitem__, units)])
            except Uncommon:
                pass
        return b"".join(map(self.alone.__getitem__, UNIT_START.split(text)))


