"""SimHash fingerprints of documents and the groups of near-equal ones.

Two fingerprints are linked when few of their 64 bits differ.  Each half of a fingerprint holds a 23-bit word and 9 further bits.
Three differing bits leave one half with at most one, so linked fingerprints share a half in which either

* the 9 further bits are equal and the 23-bit words differ in at most one bit.  The binary Golay code puts each word within
  three bits of exactly one codeword, so that codeword is within four bits of both; or
* the 23-bit words are equal.

A fingerprint is therefore listed under every codeword within four bits of its words, and under the words themselves.
Fingerprints that share such a key are compared on all 64 bits.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.operators.graph import connected_components

#: Words are runs of anything but ASCII white space.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

#: The seed of the shingle hashes; fingerprints with other seeds can't be compared.
SEED = 42

#: Generator polynomial of the binary Golay code with 23 bits, 12 of them free.
GOLAY = 0b110001110101


def fingerprint_of(text: str, words: int) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's shingles, repeats included."""
    found = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(found)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The 64-bit fingerprint of a text as a signed long.

    Only A to Z are lower-cased.  A text with fewer words than a shingle is one shingle; one without words, or null, has
    fingerprint 0.
    """
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t or "", words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def remainder(words: np.ndarray) -> np.ndarray:
    """What division by the generator leaves: equal for words that differ by a codeword."""
    left = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY << bit - 11), left)
    return left


@functools.cache
def near_codewords() -> np.ndarray:
    """For each remainder, the patterns of at most four bits that lead to a codeword; unused places repeat the first."""
    flips = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.uint32)
    lists: list[list[int]] = [[] for _ in range(2048)]
    for flip, left in zip(flips.tolist(), remainder(flips).tolist()):
        lists[left].append(flip)
    most = max(map(len, lists))
    return np.array([x + x[:1] * (most - len(x)) for x in lists], np.uint32)


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that fingerprints are listed under, and the fingerprint of each key."""
    keys, owners = [], []
    for half in (0, 1):
        bits = (prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        word, rest = bits & 0x7FFFFF, bits >> 23
        flips = near_codewords()[remainder(word)]
        codes = (word[:, None] ^ flips) >> 11
        first = np.ones(flips.shape, bool)
        first[:, 1:] = flips[:, 1:] != flips[:, :1]
        row, column = np.nonzero(first)
        keys += [half << 40 | 1 << 30 | codes[row, column].astype(np.int64) << 9 | rest[row], half << 40 | word.astype(np.int64)]
        owners += [prints[row], prints]
    return np.concatenate(keys), np.concatenate(owners)


def links_in_group(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all linked fingerprints of a group: at most one for each of them, not one for each pair."""
    waiting, todo = prints, []
    while len(waiting) or todo:
        if not todo:
            todo, waiting = [waiting[0]], waiting[1:]
        one = todo.pop()
        near = np.bitwise_count(waiting ^ one) <= distance
        for other in waiting[near]:
            yield one, other
            todo.append(other)
        waiting = waiting[~near]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that join all that belong together."""
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints with up to 3 differing bits")

    def list_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = keys_of(batch["fingerprint"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": owners.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"key": np.empty(0, np.int64), "fingerprint": np.empty(0, np.int64)})
        for batch in batches:
            if batch.empty:
                continue
            batch = pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1]))
            yield linked(batch[:whole])
            rest = batch[whole:]
        yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys, values = rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
        found = [np.stack([values[near], values[near + 1]], axis=1)]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(np.array([*links_in_group(values[at:at + size], distance)], np.uint64).reshape(-1, 2))
        both = np.concatenate(found).view(np.int64)
        return pd.DataFrame({"a": both.min(axis=1), "b": both.max(axis=1)}).drop_duplicates()

    listed = prints.select("fingerprint").mapInPandas(list_keys, "key bigint, fingerprint bigint")
    by_key = listed.repartition("key").sortWithinPartitions("key")
    return by_key.mapInPandas(compare, "a bigint, b bigint").distinct()


def groups(docs: DataFrame, id_column: str, distance: int) -> DataFrame:
    """Add ``component_id`` to documents with a ``fingerprint``: the least id that links of at most ``distance`` bits reach.

    Equal fingerprints are one node, so any number of copies costs one comparison.  Null ids belong to groups too, but name one only
    if it has no other id.  The table is read several times: hand over a stored one.
    """
    nodes = docs.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    joined = connected_components(links(nodes, distance), "a", "b")
    of_print = nodes.join(joined, nodes["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = of_print.groupBy("component").agg(F.min("least").alias("component_id"))
    members = of_print.join(names, "component").select(F.col("fingerprint").alias("__print"), "component_id")
    return docs.drop("component_id").join(members, docs["fingerprint"] == F.col("__print")).drop("__print")
