"""Byte-level BPE token ids of whole texts, with the pieces between spaces encoded once."""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import tiktoken

from enumera.session import ship_by_value

ship_by_value(__name__)

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space too long for the pattern, which would go back over it character by character.
LONG_GAP = re.compile(r"([ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,})")
#: The vocabulary's special token, which no merge gives.
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces remembered by one task; the memory is emptied when it is full.
REMEMBERED_PIECES = 500_000


def tokenizer_dir() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class Encoder(dict):
    """Token ids of texts as little-endian 16-bit integers (the vocabulary has 50,257 entries).

    No token spans a single space or line feed and the character before it.
    So a text without two adjacent white-space characters splits there, and
    every distinct piece is encoded once.  The string of the special token is
    ordinary text unless ``special`` is set; then it gives that token's id.
    """

    def __init__(self, folder: str, special: bool = False):
        super().__init__()
        self.special = tuple(SPECIAL) if special else ()
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.unsplit = tiktoken.Encoding("byte_bpe_50k-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens=SPECIAL)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = array("H", self.bpe.encode_ordinary(piece)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for gap in LONG_GAP.finditer(text) if len(text) >= 10_000 else ():
            # White space is one piece up to its last character, which belongs to what follows, if that is text.
            end = gap.end() - (gap.end() < len(text) and not text.startswith(self.special, gap.end()))
            parts += [self._encode(text[at : gap.start()]), np.array(self.unsplit.encode_ordinary(text[gap.start() : end]), "<u2").tobytes()]
            at = end
        return b"".join([*parts, self._encode(text[at:])])

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), "<u2").tobytes()
        inner = text.strip()
        single = len(" ".join(text.split())) == len(inner) >= len(text) - 1
        if not single or "\0" in text:
            return np.array(self.bpe.encode_ordinary(text), "<u2").tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))

    def decode(self, ids) -> str:
        return self.bpe.decode_bytes(ids).decode("utf-8", "replace")
