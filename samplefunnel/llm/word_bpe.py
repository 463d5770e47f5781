"""Token ids by a BPE tokenizer with word ends, whose splits never cross white space.

Words repeat, so the ids of each are kept; a new word is merged by the tiktoken
library, which is many times faster than the tokenizers library at texts of ever
new words. Both give the same ids, because the vocabulary's ids are in order of
merging: the end-of-word mark is written as one more byte, and its merges come first.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

END = "\0"
CACHED_WORDS = 400_000
#: Characters that split() and the tokenizer's own pattern treat differently, and the mark itself.
UNUSUAL = regex.compile(r"[\x00\x1c-\x1f]")
_tokenizers: dict[str, WordTokenizer] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for
    themselves, the others as letters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of whole texts as bytes, four for each id (little-endian), without special tokens."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        letters, suffix = _byte_letters(), layout["model"]["end_of_word_suffix"]
        special = {t["content"] for t in layout["added_tokens"]}
        ranks = {}
        for token, number in layout["model"]["vocab"].items():
            if token not in special:
                word, end = (token[:-len(suffix)], END.encode()) if token.endswith(suffix) else (token, b"")
                ranks[bytes(letters[c] for c in word) + end] = number
        split = next(p for p in layout["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        self.ends = np.zeros(max(ranks.values()) + 2, bool)
        self.ends[[number for word, number in ranks.items() if word.endswith(b"\0") and len(word) > 1]] = True
        ranks[b"\0"] = max(ranks.values()) + 1
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Merge new words together and note the ids of each."""
        text = self.whole.normalizer.normalize_str(" ".join(words))
        marked = self.pieces.sub(r"\g<0>\0", text)
        ids = np.asarray(self.merge.encode_ordinary(marked), "<u4")
        pieces = np.fromiter((word.count(END) for word in marked.split(" ")), np.int64)
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.cumsum(pieces)] * 4
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = raw[start:end]
            start = end

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        if UNUSUAL.search(text):
            return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
