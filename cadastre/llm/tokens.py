"""Token ids of whole texts from a tokenizer file, one library call per distinct word.

The tokenizers library spends most of its time on words it has already seen. For
tokenizers whose words never reach across a space, the ids of a text are the ids
of its space-separated pieces put together, so each distinct piece is encoded by
the library once per Python worker and looked up afterwards. Texts or tokenizers
for which that is not certain go to the library whole. Either way the ids equal
`Tokenizer.encode(text, add_special_tokens=False).ids`.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

# A worker keeps the pieces used since it met so many different ones, and as many from before.
MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_CHARS = 60

# A boundary that every supported tokenizer respects: a space after a visible character.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= )")

# A run of Latin letters, then punctuation without an apostrophe up to the end, or one line end.
_WORD_THEN_REST = re.compile(r"([^\W\d_\u0250-\U0010ffff]+)(?:(\n)(?=\S|\Z)|(?=[.,;:!?)]))(.*)", re.DOTALL)


class _NotSeparable(Exception):
    """Two whitespace characters meet at a space, so the pieces depend on each other."""


class _Pieces(dict):
    """Piece (without the space before it) to its ids as little-endian uint32 bytes.

    When it is full, its pieces become the older ones, from which those still in use come back.
    """

    def __init__(self, encoder: TextEncoder, prefix: str):
        super().__init__()
        self.encoder, self.prefix, self.older = encoder, prefix, {}

    def _keep(self, piece: str, ids: bytes) -> None:
        if len(self) >= MAX_CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids

    def __missing__(self, piece: str) -> bytes:
        if piece in self.older:
            ids = self.older.pop(piece)
            self._keep(piece, ids)
            return ids
        if not piece or piece[0].isspace():
            raise _NotSeparable
        # Words end where punctuation or a line end follows a letter: encode the word once,
        # whatever follows it.
        if piece[-1] in ".,;:!?" and "a" <= piece[-2:-1] < "\u0250" and piece[-2].isalpha():
            return self[piece[:-1]] + self.encoder.unspaced[piece[-1]]
        cut = "\n" in piece and _WORD_THEN_REST.match(piece)
        if cut:
            word, line_end, rest = cut.groups()
            after = self.encoder.unspaced
            if not line_end:
                return self[word] + after[rest]
            return self[word] + after.line_end + (after[rest] if rest else b"")
        if self.encoder.lowercases and piece.isascii() and not piece.islower():
            # In lower case, text that only resembles an added token would become one.
            lower = piece.lower()
            if lower != piece and not any(token in lower for token in self.encoder.added_tokens):
                return self[lower]
        ids = self.encoder.encode_whole(self.prefix + piece)
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            self._keep(piece, ids)
        return ids


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def splits_at_spaces(path: str) -> bool:
    """Whether the words of a tokenizer file never reach across a space."""
    with open(path, encoding="utf-8") as handle:
        return _splits_at_spaces(json.load(handle))


def _splits_at_spaces(spec: dict) -> bool:
    """Whether words never reach across a space: byte-level words that take the space before
    them, or words cut out by a pattern that drops whitespace. No affix may be added per text."""
    pre, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
        return False
    if spec.get("truncation") or spec.get("padding"):
        return False
    if pre.get("type") == "ByteLevel":
        return normalizer is None and pre.get("use_regex", True) and not pre.get("add_prefix_space", True)
    parts = pre.get("pretokenizers") or [{}]
    dropped = parts[0].get("type") == "Split" and parts[0].get("behavior") == "Removed" and parts[0].get("invert")
    kinds = {n["type"] for n in (normalizer or {}).get("normalizers", [])}
    pattern = (parts[0].get("pattern") or {}).get("Regex", "")
    plain = "[^\\s" in pattern and " " not in pattern and kinds <= {"NFC", "Replace", "Lowercase"}
    return bool(dropped and plain and all(not p.get("add_prefix_space", False) for p in parts[1:]))


class TextEncoder:
    """Encodes texts with one tokenizer file; use `text_encoder` to share it within a worker."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as handle:
            spec = json.load(handle)
        self.separable = _splits_at_spaces(spec)
        self.lowercases = any(n["type"] == "Lowercase" for n in (spec.get("normalizer") or {}).get("normalizers", []))
        self.added_tokens = [t["content"].lower() for t in spec.get("added_tokens", [])]
        self.special_chars = max((len(t["content"]) for t in spec.get("added_tokens", [])), default=0)
        self.unspaced, self.spaced = _Pieces(self, ""), _Pieces(self, " ")
        self.unspaced.line_end = self.encode_whole("\n")

    def encode_whole(self, text: str) -> bytes:
        """The library's ids of a text, which it gets in one call."""
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, text: str) -> tuple[list[int], list[bytes]]:
        """Lengths in characters and ids of consecutive pieces that together are the text."""
        words = text.split(" ")
        try:
            ids = [self.unspaced[words[0]], *map(self.spaced.__getitem__, words[1:])]
            return [len(words[0]), *(len(w) + 1 for w in words[1:])], ids
        except _NotSeparable:
            words = _SAFE_BOUNDARY.split(text)
            return list(map(len, words)), [self.encode_whole(w) for w in words]

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.separable:
            return self.encode_whole(text)
        words = text.split(" ")
        try:
            return self.unspaced[words[0]] + b"".join(map(self.spaced.__getitem__, words[1:]))
        except _NotSeparable:
            return b"".join(map(self.encode_whole, _SAFE_BOUNDARY.split(text)))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
