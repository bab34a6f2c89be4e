"""Text to the pieces that a word-end BPE model encodes one by one.

The tokenizer file (the JSON of the ``tokenizers`` library) gives the rules for
splitting, the special tokens and the vocabulary.  White space always ends a piece,
so a text's ids are those of its blank-separated chunks in a row, and each distinct
chunk has to be encoded only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from tokenizers import Tokenizer

# Unicode white space, which is narrower than what str.split() splits on.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# A word of Latin letters with marks behind it, which needs lower-casing only.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:$%&*#|]*)")
KNOWN_CHUNKS = 300_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def chunks(text: str) -> list[str]:
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [c for c in _SPACES.split(text) if c]
    return text.split()


class Splitter:
    """Cuts a chunk into pieces: strings of byte letters, or the id of a special token."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["model"]["end_of_word_suffix"] != "</w>":
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        # The vocabulary takes most of a tokenizer's memory and has no part in the splitting.
        bare = {**spec, "model": {**spec["model"], "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        rules = Tokenizer.from_str(json.dumps(bare))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def pieces(self, chunk: str) -> list[str | int]:
        plain = PLAIN_WORD.fullmatch(chunk)
        if plain:
            word, marks = plain.groups()
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_LETTERS)
            return [word, marks] if marks else [word]
        out: list[str | int] = []
        for part in self.between.split(chunk):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [piece for piece, _ in self.split(self.normalize(part))]
        return out


class Remembered(dict):
    """Results by key, computed when missing; emptied when full, which bounds its memory."""

    def __init__(self, make: Callable, limit: int = KNOWN_CHUNKS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
