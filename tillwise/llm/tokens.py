"""Token ids of the words of a text, merged once per distinct word.

The vocabularies served here drop white space, so no token spans two words and the ids of a
text are the ids of its words, one after the other. Each distinct word is merged once and
remembered. Its merges run in ``tiktoken``, several times faster than asking the ``tokenizers``
library word by word: both join the adjacent pair of the lowest id first, and a vocabulary
whose ids are not in merge order is refused.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# Distinct words a worker remembers before it starts afresh: some 200 MB.
MAX_REMEMBERED = 1_500_000
# Stands for the end of a word part while merging; parts that hold it take the library's path.
_END = "\0"


def byte_alphabet() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable bytes of Latin-1 stand for themselves; the others, in order, are written as the
    characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a word (UTF-8) to its token ids as little-endian unsigned 32-bit integers.

    It serves tokenizers that lower-case the text, drop white space, cut words by a pattern
    and mark the end of each part; any other kind is refused, because its tokens may span
    words.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        layout = json.loads(self._tokenizer.to_str())
        steps = [step["type"] for step in (layout["normalizer"] or {}).get("normalizers", [])]
        cuts = (layout["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        end = layout["model"].get("end_of_word_suffix")
        if steps != ["NFC", "Replace", "Lowercase"] or cuts[0].get("behavior") != "Removed" or not end:
            raise ValueError(f"{path} does not cut texts into lower-case words")
        pattern = cuts[0]["pattern"]["Regex"]
        self._parts = regex.compile(pattern).finditer
        self._added = tuple(token["content"] for token in layout["added_tokens"])
        self._encode = tiktoken.Encoding(
            "words", pat_str=f"[^{_END}]+{_END}", special_tokens={},
            mergeable_ranks=self._ranks(layout["model"], end),
        ).encode_ordinary

    def _ranks(self, model: dict, end: str) -> dict[bytes, int]:
        ids = [model["vocab"][left + right] for left, right in map(_pair, model["merges"])]
        if ids != sorted(ids):
            raise ValueError("the ids of the vocabulary are not in merge order")
        byte_of = {char: byte for byte, char in byte_alphabet().items()}
        ranks = {_END.encode(): len(model["vocab"])}  # every byte must have a rank of its own
        for token, rank in model["vocab"].items():
            if token not in self._added:
                part = bytes(byte_of[char] for char in token.removesuffix(end))
                if part != _END.encode():
                    ranks[part + _END.encode() * token.endswith(end)] = rank
        return ranks

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _END in text or any(special in text for special in self._added) or _has_unassigned(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            lower = text.lower() if text.isascii() else self._tokenizer.normalizer.normalize_str(text)
            parts = [lower] if lower.isalpha() else [part[0] for part in self._parts(lower)]
            ids = self._encode("".join(part + _END for part in parts))
        packed = self[word] = array("I", ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


def _has_unassigned(text: str) -> bool:
    """Whether libraries may differ on what is a letter, as some know newer characters than others."""
    return not text.isascii() and any(unicodedata.category(char) == "Cn" for char in text)


def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this worker process for one tokenizer file."""
    return WordIds(path)
