"""Encoding many texts with a tokenizer file, word by word where that is exact.

A byte-pair tokenizer first cuts a text into words and then encodes each word on its own, so
the ids of a word can be remembered. Texts made of plain Latin text are cut by the patterns
below, which hold only characters whose class is beyond doubt; any other text, and any text
that holds the string of a special token, is encoded whole by the tokenizer library.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array

_LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN = re.compile(rf"[{_LETTER}0-9 \t\n\r!-/:-@\[-`{{-~«»¿¡°§€–—‘’“”…]*")
_SUFFIX = "'s|'t|'re|'ve|'m|'ll|'d"
# How the two kinds of pre-tokenizer cut plain text: with the space before a word, or without.
_WITH_SPACE = re.compile(rf"{_SUFFIX}| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+")
_WITHOUT_SPACE = re.compile(rf"{_SUFFIX}|[{_LETTER}]+|[0-9]|[^\s{_LETTER}0-9]+")
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

MEMO_WORDS = 400_000


class _Memo(dict):
    """The ids of words seen so far, as little-endian unsigned 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = self[word] = _packed(self.encode(word))
        return found


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer given by the content of its file.

    The content is a `tokenizers` JSON file or a `sentencepiece` model. No begin, end or other
    special tokens are added; the strings of special tokens inside a text are handled as the
    library does by default.
    """

    def __init__(self, content: bytes):
        self.lower, self.cut, self.special = False, None, []
        if content.lstrip()[:1] != b"{":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.ids = lambda text: model.encode(text, num_threads=1)
            return
        from tokenizers import Tokenizer

        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.special = [t["content"] for t in spec["added_tokens"]]
        pre, normalizer = spec["pre_tokenizer"] or {}, spec["normalizer"]
        steps = pre.get("pretokenizers", [])
        if (pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]
                and normalizer is None):
            self.cut = _WITH_SPACE
        elif (len(steps) == 2 and steps[0].get("pattern") == {"Regex": _SPLIT_PATTERN} and steps[0]["invert"]
              and steps[1]["type"] == "ByteLevel" and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
              and [n["type"] for n in (normalizer or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]):
            self.cut, self.lower = _WITHOUT_SPACE, True
        self.memo = _Memo(self.ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        if self.cut is None or not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return _packed(self.ids(text))
        return b"".join(map(self.memo.__getitem__, self.cut.findall(text.lower() if self.lower else text)))


def digest(content: bytes) -> str:
    """Names a tokenizer version by the content of its file."""
    return hashlib.sha256(content).hexdigest()[:16]


_encoders: dict[str, WordEncoder] = {}


def encoder(content: bytes) -> WordEncoder:
    """The encoder of this process for a tokenizer file; it is built once per process."""
    key = digest(content)
    if key not in _encoders:
        _encoders[key] = WordEncoder(content)
    return _encoders[key]
