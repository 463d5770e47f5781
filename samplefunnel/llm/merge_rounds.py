"""Byte-level BPE by a tokenizers file, merging the symbols of many words together.

New words are laid out in one flat array of symbols. Each round looks up the ranks
of neighbouring symbols by binary search over the sorted pairs of the vocabulary,
and merges every word's pair of lowest rank, wherever it stands in the word. Words
repeat, so the ids of each are kept.

Ids and texts equal those of the tokenizers library. Ids travel as bytes, four for
each id (little-endian).
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from .byte_bpe import SPLIT_PATTERN, parts
from .word_bpe import _byte_letters as byte_letters

CACHED_WORDS = 400_000
#: Longer words rarely repeat and aren't kept.
CACHED_LETTERS = 64
#: Characters whose words are merged together.
CHARS_AT_ONCE = 1 << 20
#: Rows whose texts are encoded together.
ROWS_AT_ONCE = 500
NO_MERGE = np.int64(1 << 40)
_tokenizers: dict[str, MergeTokenizer] = {}


def _unknown_characters() -> np.ndarray:
    """True for each code point that Python's Unicode tables don't know.

    Libraries with newer tables disagree about which of them are letters.
    """
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)), bool)


class MergeTokenizer:
    """Encodes and decodes by the vocabulary and merges of a tokenizers file.

    The file must describe byte-level BPE without a prefix space, as its rules are
    built in here. Special tokens are found in texts, as the library finds them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        letters = byte_letters()
        vocabulary = layout["model"]["vocab"]
        spelled = {number: bytes(letters[c] for c in token) for token, number in vocabulary.items()}
        special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        spelled |= {number: token.encode() for token, number in special.items()}
        self.size = max(spelled) + 1
        self.spelled = [spelled.get(i, b"") for i in range(self.size)]

        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[list(letters.values())] = [vocabulary[c] for c in letters]
        left, right, made = (np.array([vocabulary[token] for token in tokens], np.int64) for tokens in
                             zip(*((a, b, a + b) for a, b in layout["model"]["merges"])))
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if (np.maximum(born[left], born[right]) >= born[made]).any() or len(set(made.tolist())) < len(made):
            raise ValueError("every merge must join symbols that earlier merges made, and make a new one")
        pairs = left * self.size + right
        self.rank = np.argsort(pairs)
        self.pairs, self.made = pairs[self.rank], made
        # Two bytes that stand together in no token are never merged: words end there too.
        self.meet = np.zeros((256, 256), bool)
        for token in self.spelled:
            self.meet[list(token[:-1]), list(token[1:])] = True

        self.split = regex.compile(SPLIT_PATTERN)
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.unknown = _unknown_characters()
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        # Special tokens have keys of another type, since a word can be spelled like one.
        self.kept = {token.encode(): np.uint32(number).tobytes() for token, number in special.items()}
        self.known: dict[str | bytes, bytes] = dict(self.kept)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``NO_MERGE``."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word; none may be empty."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        tokens, alive = self.byte_ids[raw], np.ones(len(raw), bool)
        last = np.append(~self.meet[raw[:-1], raw[1:]], True)
        last[ends - 1] = True
        at = np.arange(len(raw))  # where the symbols that may still merge stand
        ranks = np.where(last, NO_MERGE, self._ranks(tokens, np.append(tokens[1:], 0)))
        while len(at):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(at))))
            open_ = lowest < NO_MERGE
            at, ranks, last, lowest = at[open_], ranks[open_], last[open_], lowest[open_]
            first = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa", every other pair can merge, from the left.
            begins = np.append(True, np.diff(first) > 1)[:len(first)]
            run = np.maximum.accumulate(np.where(begins, first, 0))
            first = first[(first - run) % 2 == 0]

            tokens[at[first]] = self.made[ranks[first]]
            alive[at[first + 1]] = False
            last[first] = last[first + 1]
            stays = np.ones(len(at), bool)
            stays[first + 1] = False
            first = (np.cumsum(stays) - 1)[first]
            at, ranks, last = at[stays], ranks[stays], last[stays]
            touched = np.zeros(len(at) + 1, bool)
            touched[first] = touched[first - 1] = True  # the one before the first is the last, which is cut off
            changed = np.flatnonzero(touched[:-1])
            following = np.minimum(changed + 1, len(at) - 1)
            ranks[changed] = np.where(last[changed], NO_MERGE, self._ranks(tokens[at[changed]], tokens[at[following]]))
        ids = tokens[alive].astype("<u4").tobytes()
        cuts = (np.append(0, np.cumsum(alive)[ends - 1]) * 4).tolist() if words else [0]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def words(self, text: str) -> list[str]:
        """``text`` cut into the words that are merged separately."""
        if not text.isascii() and self.unknown[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]
        return self.split.findall(text)

    def _pieces(self, text: str) -> Iterator[tuple[int, list[str | bytes]]]:
        """Bounded pieces of a text, each with its length, as words and special tokens."""
        start = 0
        for found in chain(self.special.finditer(text), [None]):
            for part in parts(text[start:found.start() if found else None]):
                yield len(part), self.words(part)
            if found:
                yield len(found[0]), [found[0].encode()]
                start = found.end()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text; none for null and empty ones."""
        ids: list[list[bytes]] = []
        held: list[tuple[int, list[str | bytes]]] = []
        size = 0

        def flush() -> None:
            if len(self.known) > CACHED_WORDS:
                self.known = dict(self.kept)
            new = list(set(chain.from_iterable(words for _, words in held)).difference(self.known))
            self.known.update(zip(new, self.merge([word.encode() for word in new])))
            for number, words in held:
                ids[number].append(b"".join(map(self.known.__getitem__, words)))
            for word in new:
                if len(word) > CACHED_LETTERS:
                    del self.known[word]
            held.clear()

        for number, text in enumerate(texts):
            ids.append([])
            for length, words in self._pieces(text or ""):
                held.append((number, words))
                size += length
                if size >= CHARS_AT_ONCE:
                    flush()
                    size = 0
        flush()
        return [b"".join(found) for found in ids]

    def decode(self, ids: bytes | None) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.spelled.__getitem__, numbers)).decode("utf-8", "replace")


def tokenizer(path: str) -> MergeTokenizer:
    """The tokenizer of a file, read once in each process."""
    if path not in _tokenizers:
        _tokenizers[path] = MergeTokenizer(path)
    return _tokenizers[path]


def add_ids(documents: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Replace each text by its ids as bytes and, in the column ``decoded`` if one is named, the text they stand for.

    Columns that already had these names are left out. The tokenizer file must be
    readable on every executor. A few rows at a time are encoded and handed back, so
    that a task holds little beside the batch it is given.
    """
    added = {ids: "binary"} | ({decoded: "string"} if decoded else {})
    kept = [name for name in documents.columns if name not in (*added, text)]
    schema = T.StructType([documents.schema[name] for name in kept])
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(path)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                *others, texts = batch.slice(start, ROWS_AT_ONCE).columns
                found = tokens.encode(t.as_py() for t in texts)
                new = [pa.array(found, pa.binary())]
                if decoded:
                    new.append(pa.array(map(tokens.decode, found), pa.string()))
                yield pa.record_batch([*others, *new], schema.names)

    return documents.select(*kept, text).mapInArrow(run, schema)
