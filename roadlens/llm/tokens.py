"""Whole texts to token ids with a public tokenizer, fast enough for a corpus.

Byte-level BPE never merges across the start of a word, so a text is cut before single
spaces and each distinct piece is encoded once by the tokenizers library.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

from roadlens.llm.common import Memo, kept

SPECIAL_MARK = "<|"  # special tokens in a text keep their own ids
TOKENIZER_FILE = "byte_bpe_50k.json"
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# White space other than spaces and line feeds, as Python's str.isspace has it.
ODD_SPACES = ("\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
              "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
WORD_THEN_MARKS = re.compile(r"( ?[A-Za-z]+)([^A-Za-z0-9\s'\x80-\U0010ffff]+)")
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level BPE writes the bytes that are no visible Latin-1 character as U+0100 and up, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


def byte_letters(text: str) -> str:
    """UTF-8 bytes as the letters byte-level BPE writes them: printable ones stand for themselves."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", BYTE_LETTERS[32])
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


class Encoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words = Memo(lambda word: self._encode(" " + word), limit=600_000)
        self.marks = Memo(self._encode, limit=10_000)

    def _encode(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):  # one pre-token: straight to the library's BPE model
            ids = [t.id for t in self.tokenizer.model.tokenize(byte_letters(piece))]
        elif (parts := WORD_THEN_MARKS.fullmatch(piece)) and SPECIAL_MARK not in piece:
            known = self.words.get(parts[1][1:]) if piece[0] == " " else None
            return (known or self._encode(parts[1])) + self.marks[parts[2]]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "  " in text or " \n" in text or "\n " in text or any(c in text for c in ODD_SPACES):
            return b"".join(self.words[p[1:]] if p[0] == " " and len(p) > 1 else self._encode(p)
                            for p in SAFE_CUT.split(text))
        first, *rest = text.split(" ")
        return (self._encode(first) if first else b"") + b"".join(map(self.words.__getitem__, rest))


def encoder(path: str | None = None) -> Encoder:
    """This process's encoder; without a path, the file in the folder TOKENIZER_DIR names here."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return kept(("encoder", path), lambda: Encoder(path))
