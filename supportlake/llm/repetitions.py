"""Find stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of at least ``LEAST`` words and ``TIMES`` periods in which words one period apart are equal, and which can't be
extended.  To find all runs of a text:

1. Re-Pair: replace pairs of neighbouring symbols that occur more than once by new symbols, the more frequent of overlapping pairs first, until no
   pair repeats.  What then is left is paired evenly, up to one symbol for the text.
2. Each run lies across the middle of the smallest symbol that holds it.  So look for runs across the middle of each symbol, once for all its places.
   Such a run repeats the 8 words before or after the middle one period away; equal substrings are compared by checksums.
3. Carry what was found over to all places of the symbol, and drop what lies inside a longer stretch of the same period.

In a text with a run some 16 words recur; texts without are done at once.  Words are separated by spaces, tabs and line ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The least words and periods of a run.
LEAST, TIMES = 24, 3
#: Words beside the middle of a symbol that a run must repeat: half of what is equal one period apart in the shortest run.
SIDE = (LEAST - LEAST // TIMES) // 2
#: Words handled at once, unless a single text has more.
AT_ONCE = 300_000
#: Moduli and bases of the checksums.
MODULI = ((2147483647, 1103515245), (2147483629, 1222222229))


def grams(ids: np.ndarray, doubled: int) -> np.ndarray:
    """Hashes of the 2 ** ``doubled`` words from each place on; the last places wrap around."""
    keys = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(32)
    for i in range(doubled):
        keys = (keys * np.uint64(0xD6E8FEB86659FD93)) ^ np.roll(keys, -(1 << i))
        keys *= np.uint64(0xFF51AFD7ED558CCD)
        keys ^= keys >> np.uint64(32)
    return keys


def recurring(ids: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The texts in which some ``2 * SIDE`` words occur twice."""
    whole = np.flatnonzero(np.arange(len(ids)) + 2 * SIDE <= ends[text])
    keys = grams(ids, 4)[whole] ^ (text[whole].astype(np.uint64) * np.uint64(0xC4CEB9FE1A85EC53))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text[whole[np.isin(keys, twice)]]) if len(twice) else np.empty(0, np.int64)


def symbols(ids: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol, start, middle and end of each place of each symbol that is long enough to hold a run."""
    sign = np.unique(text * (ids.max(initial=0) + 1) + ids, return_inverse=True)[1]  # texts share no signs
    start, used = np.arange(len(ids)), len(ids)
    found, waiting = [], []

    def join(sign, start, text, chosen, new):
        """Put a new sign for each chosen one and the one after it."""
        end = np.where(np.append(text[1:] != text[:-1], True), ends[text], np.append(start[1:], 0))
        long = end[chosen + 1] - start[chosen] >= LEAST
        found.append((new[long], start[chosen][long], start[chosen + 1][long], end[chosen + 1][long]))
        sign[chosen] = new
        left = np.ones(len(sign), bool)
        left[chosen + 1] = False
        return sign[left], start[left], text[left]

    while len(sign):
        both = np.append(text[1:] == text[:-1], False)
        _, pair, times = np.unique(np.where(both, sign * used + np.roll(sign, -1), -1), return_inverse=True, return_counts=True)
        rank = np.where(both & (times[pair] > 1), times[pair] * len(times) + pair, -1)
        best = (rank >= 0) & (rank >= np.append(-1, rank[:-1])) & (rank >= np.append(rank[1:], -1))
        at = np.arange(len(rank))  # neighbours are both best only where one sign repeats: take every other one
        best &= (at - np.maximum.accumulate(np.where(best, -1, at))) % 2 == 1
        busy = np.zeros(len(ends), bool)
        busy[text[best]] = True
        done = ~busy[text]
        waiting.append((sign[done], start[done], text[done]))
        names, new = np.unique(pair[best], return_inverse=True)
        sign, start, text = join(sign[~done], start[~done], text[~done], np.flatnonzero(best[~done]), new + used)
        used += len(names)
    sign, start, text = (np.concatenate([w[i] for w in waiting]) for i in range(3))
    order = np.argsort(start, kind="stable")
    sign, start, text = sign[order], start[order], text[order]
    while (text[1:] == text[:-1]).any():
        at = np.arange(len(text))
        first = np.maximum.accumulate(np.where(np.append(True, text[1:] != text[:-1]), at, 0))
        chosen = np.flatnonzero(((at - first) % 2 == 0) & np.append(text[1:] == text[:-1], False))
        sign, start, text = join(sign, start, text, chosen, np.arange(len(chosen)) + used)
        used += len(chosen)
    return tuple(np.concatenate([f[i] for f in found]) for i in range(4))


class Checksums:
    """Compares substrings of one sequence by polynomial checksums of all its prefixes."""

    def __init__(self, ids: np.ndarray):
        self.tables = []
        for modulus, base in MODULI:
            powers = np.ones(len(ids) + 1, np.int64)
            known = 1
            while known <= len(ids):
                more = min(known, len(ids) + 1 - known)
                powers[known:known + more] = powers[:more] * (powers[known - 1] * base % modulus) % modulus
                known += more
            sums = np.append(0, np.cumsum((ids + 1) % modulus * powers[:-1] % modulus) % modulus)
            self.tables.append((modulus, powers, sums))

    def equal(self, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``left`` and from ``right``, which is no less, are the same."""
        same = np.ones(len(left), bool)
        for modulus, powers, sums in self.tables:
            same &= (sums[left + size] - sums[left]) % modulus * powers[right - left] % modulus == (sums[right + size] - sums[right]) % modulus
        return same

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words are the same from ``left`` and ``right`` on, or before them, up to ``most``."""
        size = np.zeros(len(left), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            more = size + step
            open_ = np.flatnonzero(more <= most)
            shift = more[open_] if back else -size[open_]
            size[open_] += step * self.equal(left[open_] - shift, right[open_] - shift, np.full(len(open_), step))
            step >>= 1
        return size


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: the owners 0, 0, 2, 2, 2 and their members 0, 1, 0, 1, 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def across(ids: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretch, start, end and period of the runs across the ``middle`` of stretches of the text."""
    keys = np.unique(grams(ids, 3), return_inverse=True)[1]
    size = len(ids) + 1
    places = np.sort(keys * size + np.arange(len(ids)))
    sums, out = Checksums(ids), []
    for anchor in (middle, middle - SIDE):
        inside = np.flatnonzero((anchor >= low) & (anchor + SIDE <= high))
        reach = (high - low)[inside] // TIMES
        at = anchor[inside]
        first = np.searchsorted(places, keys[at] * size + np.maximum(low[inside], at - reach))
        last = np.searchsorted(places, keys[at] * size + np.minimum(high[inside] - SIDE, at + reach), "right")
        ends = np.cumsum(last - first)
        for part in np.split(np.arange(len(at)), np.searchsorted(ends, np.arange(4_000_000, ends[-1] if len(ends) else 0, 4_000_000))):
            owner, member = spread((last - first)[part])
            other, one, which = places[first[part][owner] + member] % size, at[part][owner], inside[part][owner]
            apart = other != one
            left, right, which = np.minimum(other, one)[apart], np.maximum(other, one)[apart], which[apart]
            period = right - left
            start = left - sums.common(left, right, left - low[which], back=True)
            end = right + sums.common(left, right, high[which] - right, back=False)
            run = np.flatnonzero((end - start >= np.maximum(LEAST, TIMES * period)) & (start < middle[which]) & (end > middle[which]))
            out.append((which[run], start[run], end[run], period[run]))
    found = np.unique(np.concatenate([np.stack(o, 1) for o in out]), axis=0)
    return tuple(found.T)


def runs(ids: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of start, end and period, in order; ``text`` has the number of each word's text, ``ends`` where each text ends."""
    symbol, low, middle, high = symbols(ids, text, ends)
    order = np.argsort(symbol, kind="stable")
    symbol, low, middle, high = symbol[order], low[order], middle[order], high[order]
    first = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])[:len(symbol)])
    times = np.diff(np.append(first, len(symbol)))
    which, start, end, period = across(ids, low[first], middle[first], high[first])
    owner, member = spread(times[which])
    shift = low[first[which][owner] + member] - low[first[which]][owner]
    start, end, period = start[owner] + shift, end[owner] + shift, period[owner]
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(ids) + 1) + end)  # the furthest end so far of the same period
    whole = np.append(True, period[1:] * (len(ids) + 1) + end[1:] > reach[:-1])[:len(start)]
    order = np.flatnonzero(whole)[np.lexsort((period[whole], end[whole], start[whole]))]
    found = np.stack([start, end, period], 1)[order]
    least = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]  # not its multiples
    return found[least]


def repetitions(column: Column) -> Column:
    """A struct of ``runs``, each with the ``start`` (word number from 0), ``length`` and ``period`` in words, and the text ``collapsed``.

    Runs are ordered by start, then period; where periods are multiples of each other the least counts.  ``collapsed`` keeps of each run
    the first period and joins the words that are left by single spaces.  A null or empty text has no runs and an empty ``collapsed``.
    Equal texts get equal results.  A single text must fit into a task's memory, at about 200 bytes a word.
    """
    def find(words: list[list[bytes]]) -> Iterator[tuple]:
        sizes = np.array([len(w) for w in words])
        ids = pd.factorize(np.array([x for w in words for x in w], dtype=object))[0].astype(np.int64)
        text, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        some = np.isin(text, recurring(ids, text, ends))
        part, where = ids[some], np.flatnonzero(some)
        number, packed = np.unique(text[some], return_inverse=True)
        found = runs(part, packed, np.cumsum(sizes[number])) if len(part) else np.empty((0, 3), np.int64)
        owner = text[where[found[:, 0]]]
        begin = where[found[:, 0]] - (ends - sizes)[owner]
        length, period = found[:, 1] - found[:, 0], found[:, 2]
        at = np.searchsorted(owner, np.arange(len(words) + 1))
        for i, w in enumerate(words):
            mine = slice(at[i], at[i + 1])
            if at[i] < at[i + 1]:
                change = np.zeros(len(w) + 1, np.int64)
                np.add.at(change, begin[mine] + period[mine], 1)
                np.add.at(change, begin[mine] + length[mine], -1)
                w = [w[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            yield [*zip(begin[mine].tolist(), length[mine].tolist(), period[mine].tolist())], b" ".join(w).decode("utf-8", "surrogatepass")

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        parts, words, size = [], [], 0
        for i, text in enumerate(texts):
            words.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
            size += len(words[-1])
            if size >= AT_ONCE or i == len(texts) - 1:
                found, collapsed = zip(*find(words))
                parts.append(pa.StructArray.from_arrays([pa.array(found, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"]))
                words, size = [], 0
        return pa.concat_arrays(parts)

    return collapse.asNondeterministic()(column)  # else Spark may run it again for each use of a field
