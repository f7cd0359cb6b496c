"""Token ids of texts by a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array

import regex

DEFAULT_FILE = "word_bpe_49k.json"
#: How the word tokenizer splits normalised text; white space is dropped.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Bytes that byte-level vocabularies write as themselves; the others follow from code point 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LEVEL = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}
_ENCODERS: dict[int, "Encoder"] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``), read where the job starts."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


class _Words(dict):
    """Ids of single words and signs, by the tokenizer's model."""

    def __init__(self, tokenizer, limit: int):
        super().__init__()
        self.tokenize, self.limit = tokenizer.model.tokenize, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTE_LEVEL)
        self[word] = ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        return ids


class Encoder(dict):
    """Ids of whole texts, as little-endian unsigned 32-bit bytes, equal to those of ``Tokenizer.encode``.

    The word tokenizer drops white space and never joins text across it, so a text's ids
    are those of its pieces between spaces. Most of a corpus repeats a modest vocabulary;
    the ids of pieces and words seen before are remembered, up to fixed numbers of them.
    """

    def __init__(self, content: str, pieces: int = 250_000, words: int = 900_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        splits = json.loads(content)["pre_tokenizer"]["pretokenizers"]
        if splits[0].get("pattern", {}).get("Regex") != WORD_SPLIT:
            raise ValueError("the tokenizer file must split text into words and drop white space")
        self.limit, self.words, self.split = pieces, _Words(self.tokenizer, words), regex.compile(WORD_SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece)
        if "<|" in plain or "Σ" in plain:  # special tokens; a capital whose small form depends on its place
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            ids = b"".join(map(self.words.__getitem__, self.split(plain.lower())))
        self[piece] = ids
        return ids

    def encode(self, text: str | None, end: int) -> bytes:
        """Ids of the text (null: none), then the end id."""
        pieces = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, pieces)) + end.to_bytes(4, "little")


def encoder(content: str) -> Encoder:
    """The process's encoder for this tokenizer, so that later tasks reuse what earlier ones remembered."""
    key = zlib.crc32(content.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(content)
    return _ENCODERS[key]
