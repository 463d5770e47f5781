"""Byte-level BPE encoding and decoding by a local rank file.

Ids travel as bytes, four for each id (little-endian), which keeps a long
text's ids in one compact value.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pattern that splits a text before merging, as published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No match goes from a letter or digit on into white space, and none looks back,
#: so a text cut there gives the same matches.
SAFE_BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}])(?=\s)")
PART_CHARS = 100_000
_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, read once in each process."""
    if rank_file not in _encodings:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[rank_file] = tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN,
                                                  mergeable_ranks=ranks, special_tokens={})
    return _encodings[rank_file]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, tokenizer: tiktoken.Encoding) -> bytes:
    """The ids of a whole text; none for a null or empty one."""
    return b"".join(np.asarray(tokenizer.encode_ordinary(part), "<u4").tobytes() for part in parts(text or ""))


def encode_column(text: Column, rank_file: str) -> Column:
    """The ids of each text as bytes. The rank file must be readable on every executor."""
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = encoding(rank_file)
        for texts in batches:
            yield pd.Series([encode(t, tokenizer) for t in texts], dtype="object")

    return ids(text)


def decode_column(ids: Column, rank_file: str) -> Column:
    """The bytes that ids stand for. They need not be valid UTF-8: an id can end inside a character."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = encoding(rank_file)
        for values in batches:
            yield pd.Series([tokenizer.decode_bytes(np.frombuffer(v or b"", "<u4").tolist()) for v in values], dtype="object")

    return decoded(ids)
