"""Byte-pair encoding and decoding of whole texts.

Encoding places, at each position of a word, the longest vocabulary token found by an Aho-Corasick
automaton, and accepts it only if the pair it forms with the token before it is compatible: that is,
if merging the two tokens' joined text gives back exactly those two tokens.  Otherwise it tries the next
shorter token, and steps back one token when none is left.  A sequence whose neighbouring pairs are all
compatible is the one that applying the merges gives, and a position once found dead is never tried
again, so the work is linear in the word's length.

Decoding gathers the bytes of all ids at once from one table of token bytes and its offsets.
"""

from __future__ import annotations

import functools
import json
import re

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct pieces of text whose ids a Python worker remembers.
REMEMBERED_PIECES = 1 << 19

#: A run of Latin letters that ends before an ASCII character of another kind is a word of its own.
WORD = r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\t-\r -@\[-`{-~]|\Z)"

#: Other pieces: white space with what follows it up to the next white space.  No token crosses the border of a
#: piece.  The split pattern doesn't count the four separators U+001C to U+001F as white space.
PIECE = re.compile(WORD + r"|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
WORD = re.compile(WORD)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself for visible
    Latin-1 characters, the next free character from U+0100 for the others."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class ByteBpe(dict):
    """Ids of pieces of text, as little-endian unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.tokens = ahocorasick.Automaton()
        for token in self.ids:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.prefix: dict[str, str | None] = {}
        self.alphabet = byte_alphabet()

    def merged(self, text: str) -> list[str]:
        """What applying the merges one by one, lowest rank first, gives."""
        parts, none = list(text), len(self.rank)
        while len(parts) > 1:
            ranks = [self.rank.get(p, none) for p in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        pair = left, right
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED_PIECES:
                self.pairs.clear()
            self.pairs[pair] = self.merged(left + right) == [left, right]
        return self.pairs[pair]

    def shorter(self, token: str) -> str | None:
        """The longest token that the given one starts with."""
        if token not in self.prefix:
            self.prefix[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
        return self.prefix[token]

    def encode_word(self, word: str) -> list[str]:
        placed: list[str] = []
        at, end, dead, pairs = 0, len(word), set(), self.pairs
        token = None
        while at < end:
            if token is None:
                token = word if word in self.ids and not placed else next(self.tokens.iter_long(word, at))[1]
            while token:
                if at + len(token) not in dead:
                    fits = not placed or pairs.get((placed[-1], token))
                    if fits or fits is None and self.compatible(placed[-1], token):
                        break
                token = self.shorter(token)
            if token:
                placed.append(token)
                at += len(token)
                token = None
            else:
                dead.add(at)
                last = placed.pop()
                at -= len(last)
                token = self.shorter(last) or ""
        return placed

    def __missing__(self, piece: str) -> bytes:
        words = ["".join(map(self.alphabet.__getitem__, piece.encode()))] if WORD.fullmatch(piece) else [w for w, _ in self.split(piece)]
        ids = [self.ids[t] for word in words for t in self.encode_word(word)]
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, PIECE.findall(text)))
        out, at = [], 0
        for m in [*self.special_split.finditer(text), None]:
            out += map(self.__getitem__, PIECE.findall(text[at:m.start() if m else len(text)]))
            if m:
                out.append(np.array([self.special[m[0]]], "<u4").tobytes())
                at = m.end()
        return b"".join(out)


class TokenBytes:
    """The bytes of all tokens one after the other, and where each token's start."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        texts = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        texts = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4")
        start, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = start - (np.cumsum(size) - size)
        return self.bytes[np.arange(size.sum()) + np.repeat(shift, size)].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One table for each worker process, kept between its tasks."""
    return ByteBpe(path)


@functools.lru_cache(maxsize=2)
def load_bytes(path: str) -> TokenBytes:
    """What decoding needs, far smaller than what encoding does."""
    return TokenBytes(path)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers.  A null text counts as empty.

    ``tokenizer_file`` is a byte-level BPE vocabulary as JSON, at a path that every worker can read.  The strings
    of its special tokens become those tokens.
    """
    @F.pandas_udf("binary")
    def token_ids(texts: pd.Series) -> pd.Series:
        bpe = load(tokenizer_file)
        return texts.map(lambda t: bpe.encode(t or ""))

    return token_ids.asNondeterministic()(text)  # else Spark may encode again for each use of the ids


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of ids that :func:`encode` made; special tokens are kept, null ids give null."""
    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        table = load_bytes(tokenizer_file)
        return column.map(lambda b: None if b is None else table.decode(b))

    return text_of(ids)


def round_trip(text: Column, tokenizer_file: str, rows: int = 256) -> Column:
    """A struct of what :func:`encode` gives, ``ids``, and the ``text`` that :func:`decode` makes of it.

    One worker process does both, and holds Python values of at most ``rows`` texts at a time.
    """
    @F.arrow_udf("struct<ids:binary,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe, table, parts = load(tokenizer_file), load_bytes(tokenizer_file), []
        for at in range(0, max(len(texts), 1), rows):
            ids = [bpe.encode(t or "") for t in texts.slice(at, rows).to_pylist()]
            decoded = pa.array([table.decode(i) for i in ids], pa.string())
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "text"]))
        return pa.concat_arrays(parts)

    return both.asNondeterministic()(text)  # else Spark may run it again for each use of a field
