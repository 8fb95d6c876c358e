"""Pack tokenised documents into sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  The pieces are then packed by their lengths
alone: going through the length histogram from the longest length down, all pieces of a length go into the packs that are
shortest so far and still have room, and into new packs when none has.  Equal packs are one pattern with a count, so this step
costs the same for a thousand documents as for a trillion.  A piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supportlake.llm.ranks import with_position

#: Distinct words whose ids a Python worker remembers, some 100 MB.
REMEMBERED_WORDS = 1 << 18

#: Pieces of one length that one task numbers.
ROWS_PER_BUCKET = 100_000

#: A run of Latin letters that ends before white space or an ASCII character of another kind, or else all up to the next white
#: space.  No token crosses the border of such a piece.  The split pattern doesn't count U+001C to U+001F as white space.
WORDS = re.compile(r"[a-zß-öø-ÿ]+(?=[\s!-@\[-`{-~]|\Z)|[\S\x1c-\x1f]+")
LETTERS = re.compile("[a-zß-öø-ÿ]+")


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers.

    For vocabularies that drop white space and capitals: there, a text's ids are those of its words one after the other.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        #: Whether a token ends a word, by its id.
        self.last = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Words of letters are encoded many at a time and told apart by the tokens that end a word; that takes half the time.
        """
        plain = [*filter(LETTERS.fullmatch, words)]
        rows = [" ".join(plain[i:i + 200]) for i in range(0, len(plain), 200)]
        ids = np.array([i for made in self.tokenizer.encode_batch_fast(rows, add_special_tokens=False) for i in made.ids], "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) == len(plain):
            data = ids.tobytes()
            self.update(zip(plain, [data[a:b] for a, b in zip([0, *ends], ends)]))
            words = [w for w in words if w not in self]
        for word, made in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(made.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        # special tokens are lower case only, and the vocabulary turns every capital sigma into the same letter
        words = [WORDS.findall(t if "Σ" in t or "<|" in t else t.lower()) for t in texts]
        if len(self) >= REMEMBERED_WORDS:
            # frequent words were met first, so they stay
            for word in list(self)[REMEMBERED_WORDS // 2:]:
                del self[word]
        # each word is looked up once, as that takes most of the time
        found = [[*map(self.get, ws)] for ws in words]
        gaps = [[i for i, ids in enumerate(known) if ids is None] for known in found]
        self.learn(list({ws[i] for ws, places in zip(words, gaps) for i in places}))
        for ws, known, places in zip(words, found, gaps):
            for i in places:
                known[i] = self[ws[i]]
        return [b"".join(known) for known in found]


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordIds:
    """One table for each worker process, kept between its tasks."""
    return WordIds(path)


def pieces(text: Column, tokenizer_file: str, end_id: int, capacity: int) -> Column:
    """An array of a text's pieces: ``start`` in its document's ids, ``length``, ``ids`` (little-endian unsigned 32-bit)
    and ``doc_tokens``, the number of its document's ids.

    Each document ends with ``end_id``; a null text is an empty one, so it has that id alone.  All pieces but the last
    hold ``capacity`` ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]))

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary,doc_tokens:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        words, parts = load(tokenizer_file), []
        for at in range(0, max(len(texts), 1), 64):  # few texts are Python values at a time
            out = []
            for ids in words.encode([t or "" for t in texts.slice(at, 64).to_pylist()]):
                ids += end
                out.append([{"start": i // 4, "length": len(part) // 4, "ids": part, "doc_tokens": len(ids) // 4}
                            for i in range(0, len(ids), 4 * capacity) for part in [ids[i:i + 4 * capacity]]])
            parts.append(pa.array(out, kind))
        return pa.concat_arrays(parts)

    return cut(text)


def patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs as (lengths in order, number of such packs), shortest pack first over the length histogram."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by the room that is left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in packs if r >= length), default=None)
            if room is None:
                room, lengths, count = capacity, (), left
            else:
                lengths, count = packs[room].popitem()
            used = min(left, count)
            if used < count:
                packs[room][lengths] = count - used
            elif room in packs and not packs[room]:
                del packs[room]
            after = packs[room - length]
            after[(*lengths, length)] = after.get((*lengths, length), 0) + used
            left -= used
    return [(lengths, n) for by in packs.values() for lengths, n in by.items()]


def pack(df: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that together tell pieces apart; they settle which of several equally long pieces goes where.
    The pieces are read three times, so hand over a stored table.  Only the length histogram reaches the driver: at most
    ``capacity`` rows.  An empty table gives an empty result.
    """
    histogram = {r["length"]: r["count"] for r in df.groupBy("length").count().collect()}
    spots, sequence = [], 0
    taken: dict[int, int] = defaultdict(int)
    for lengths, count in patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            spots.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    spots.sort()
    length, first, start, at = np.array(spots or [(0, 0, 0, 0)], dtype=np.int64).T
    most = max(histogram.values(), default=0) + 1
    keys = length.astype(object) * most + first if capacity * most >= 1 << 62 else length * most + first

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        spot = np.searchsorted(keys, lengths.to_numpy() * most + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": start[spot] + ranks.to_numpy() - first[spot], "offset": at[spot]})

    buckets = most // ROWS_PER_BUCKET + 1
    ranked = with_position(df, ["length"], F.pmod(F.xxhash64(*order), F.lit(buckets)), [F.col(c) for c in order], "__rank")
    return (ranked.withColumn("__spot", place("length", "__rank"))
            .withColumns({"sequence_id": F.col("__spot.sequence_id"), "offset": F.col("__spot.offset")}).drop("__rank", "__spot"))
