"""Find the faults of conversations and repair them by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an assistant's turn.  Its turns may be kept
(free), given the role of a user or assistant (2), deleted (3) or inserted without text (2); a truncated turn that stays costs 1.  Blank and
repeated turns must go.  Of equally cheap repairs, the one whose edits read least as a string of initials (D, I, K, R) is taken.

The costs from each turn to the end follow from the costs after it, turn by turn: a Viterbi pass from the end.  To run it in parallel,
the ordered turns are cut into pieces of at most 4,096 and each piece starts from guessed costs.  Pieces then run again with what their
neighbours found, until no piece's costs change by more than a constant.  Guesses wear off within a few turns, so one or two passes
settle nearly every conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most turns in one piece, as a power of two.
PIECE_BITS = 12
#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = " \t\n\x0b\x0c\r"

#: What edits cost, and what a truncated turn adds if it stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Where a conversation can stand: at its start, after the system, after a user, after an assistant; and which turn leads where.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Where an inserted turn, or one with a new role, leads.
ONWARD = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs at the end of a conversation, by where it stands; they also serve as the guess.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Codes of a turn that must go and of the conversation's end.  Others are the role's initial or "-", in capitals or "_" if truncated.
FORCED, END = "x", "$"


@cache
def step(after: tuple[int, ...], code: str) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs before a turn, less the least of them, and from each standing the edits up to this turn, where they lead and their cost.

    Few different costs exist, so nearly every call is answered from memory.
    """
    if code == END:
        return AT_END, (("", START, 0), ("II", ASSISTANT, 2 * INSERT), ("I", ASSISTANT, INSERT), ("", ASSISTANT, 0))
    role, stay = code.lower(), 0 if code.islower() or code == "-" else TRUNCATED
    ways = []
    for at in range(4):
        found = {"D": (DELETE + after[at], at)}
        if code != FORCED:
            if role in FOLLOWS[at]:
                found["K"] = (stay + after[FOLLOWS[at][role]], FOLLOWS[at][role])
            found["R"] = (REROLE + stay + after[ONWARD[at]], ONWARD[at])
        ways.append(found)
    costs = [min(cost for cost, _ in found.values()) for found in ways]
    for _ in range(2):
        costs = [min(costs[at], INSERT + costs[ONWARD[at]]) for at in range(4)]
    edits = []
    for at in range(4):
        letters, cost = "", costs[at]
        while True:
            options = ways[at] | {"I": (INSERT + costs[ONWARD[at]], ONWARD[at])}
            letter = min(x for x, (price, _) in options.items() if price == costs[at])
            letters, at = letters + letter, options[letter][1]
            if letter != "I":
                break
        edits.append((letters, at, cost - after[at]))
    return tuple(cost - min(costs) for cost in costs), tuple(edits)


def trace(codes: str, after: tuple[int, ...], at: int) -> tuple[tuple[int, ...], str, int, int]:
    """Costs before a piece, its edits when entered from ``at``, where they lead and what they cost."""
    rows = []
    for code in reversed(codes):
        after, edits = step(after, code)
        rows.append(edits)
    letters, total = [], 0
    for edits in reversed(rows):
        found, at, cost = edits[at]
        letters.append(found)
        total += cost
    return after, "".join(letters), at, total


def traced(codes: pd.Series, tail: pd.Series, entry: pd.Series) -> pd.DataFrame:
    """``trace`` of many pieces.  A piece of nothing but forced deletions hands on what it gets: ``head`` and ``leads`` are null."""
    out = []
    for text, after, at in zip(codes, tail, entry):
        head, audit, leads, cost = trace(text, tuple(int(x) for x in after), int(at))
        out.append((None, audit, None, cost) if text.strip(FORCED) == "" else (list(head), audit, leads, cost))
    return pd.DataFrame(out, columns=["head", "audit", "leads", "cost"]).astype({"leads": "Int32"})


def in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that everything here works on; a null role or text counts as one space."""
    words = F.coalesce(F.col(f"`{text}`"), F.lit(" "))
    return turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), words.alias("text"),
                        F.substring(words, 1, 50).alias("opening"), F.md5(F.encode(words, "UTF-8")).alias("digest"))


#: Turns without a number come first; those of one number follow role and text.
ORDER = ["conversation", "turn", "role", "opening", "digest"]


def pieces(rows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each conversation in pieces of consecutive turns: their codes, initials, faults and turn numbers."""
    bare = F.rtrim("text", F.lit(SPACE))
    marked = rows.select(*ORDER, (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    # equal turns differ in their copy number alone, so even a turn that repeats without end is dealt to many tasks
    marked = marked.withColumn("copy", F.monotonically_increasing_id())
    placed = store(marked.repartitionByRange(*ORDER, "copy").sortWithinPartitions(*ORDER, "copy")
                   .select("conversation", "turn", "role", "digest", "blank", "truncated", F.monotonically_increasing_id().alias("place")))
    first = placed.where(~F.col("blank")).groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    repeated, truncated = ~F.col("blank") & F.col("new").isNull(), F.col("new").isNotNull() & F.col("truncated")
    code = F.when(F.col("new").isNull(), FORCED).when(F.col("truncated"), F.translate(F.upper(initial), "-", "_")).otherwise(initial)
    turns = placed.join(first, "place", "left").select("conversation", "turn", F.shiftright("place", PIECE_BITS).alias("piece"), "blank", repeated.alias("repeated"),
                                                       truncated.alias("cut"), F.struct("place", code.alias("code"), initial.alias("initial")).alias("row"))
    ordered = F.array_sort(F.collect_list("row"))
    grouped = turns.groupBy("conversation", "piece").agg(
        ordered.alias("rows"), F.count_if("blank").alias("blank"), F.count_if("repeated").alias("duplicate"), F.count_if("cut").alias("truncated"),
        F.min("turn").alias("least"), F.max("turn").alias("most"), F.size(F.collect_set("turn")).alias("numbers"))
    join = lambda field: F.array_join(F.transform("rows", lambda x: x[field]), "")
    return grouped.withColumns({"codes": join("code"), "initials": join("initial")}).drop("rows")


def settled(cut: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pieces with their ``audit`` and ``cost``, once costs and standings agree from piece to piece."""
    guess = F.array(*[F.lit(cost) for cost in AT_END])
    trace_all = F.pandas_udf(traced, "struct<head:array<int>,audit:string,leads:int,cost:bigint>")
    run = lambda df: df.withColumn("t", trace_all("codes", "tail", "entry")).select(*df.columns, "t.*")
    tried = store(run(cut.withColumns({"tail": guess, "entry": F.lit(START)})))
    done, open_ = tried.where("alone"), tried.where("not alone")
    beside = "OVER (PARTITION BY conversation ORDER BY piece)"
    while True:
        heard = open_.withColumns({"new_tail": F.coalesce(F.expr(f"lead(head) IGNORE NULLS {beside}"), guess),
                                   "new_entry": F.coalesce(F.expr(f"lag(leads) IGNORE NULLS {beside}"), F.lit(START))})
        if heard.where("new_tail != tail OR new_entry != entry").isEmpty():
            return done.unionByName(open_)
        again = heard.drop("tail", "entry", "head", "audit", "leads", "cost").withColumnsRenamed({"new_tail": "tail", "new_entry": "entry"})
        open_ = store(run(again)).select(open_.columns)


def repairs(turns: DataFrame, store: Callable[[DataFrame], DataFrame], conversation: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """One row for each ``conversation``: its faults, and the ``cost`` and ``audit`` of its cheapest repair.

    ``gaps`` counts the numbers missing between the least and the greatest turn, ``illegal`` the neighbours other than system and user, user
    and assistant, assistant and user.  Each turn counts under one fault: ``blank`` without text, ``duplicate`` if role and text came before,
    ``truncated`` without a final ``.``, ``!`` or ``?``.  ``audit`` has the initials of the edits in order.

    Turns with a null number come first, those with one number are ordered by role and text.  Null roles and texts count as one space.  Rows with a null conversation form one
    conversation.  Other columns are ignored.  ``store`` writes a table and reads it back.
    """
    cut = pieces(in_order(turns, conversation, turn, role, text), store)
    beside = Window.partitionBy("conversation").orderBy("piece")
    before, last = F.lag("piece").over(beside).isNull(), F.lead("piece").over(beside).isNull()
    pairs = F.concat(F.coalesce(F.lag(F.right("initials", F.lit(1))).over(beside), F.lit("")), F.col("initials"))
    cut = cut.withColumns({"alone": before & last, "codes": F.when(last, F.concat("codes", F.lit(END))).otherwise(F.col("codes")),
                           "illegal": F.length(pairs) - 1 - F.regexp_count(pairs, F.lit("(?=su|ua|au)")),
                           "numbers": F.col("numbers") - F.coalesce((F.lag("most").over(beside) == F.col("least")).cast("int"), F.lit(0))})
    steps = F.array_sort(F.collect_list(F.struct("piece", "audit")))
    return settled(cut, store).groupBy("conversation").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), F.sum("blank").alias("blank"), F.sum("duplicate").alias("duplicate"),
        F.sum("truncated").alias("truncated"), F.sum("illegal").cast("bigint").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(steps, lambda x: x["audit"]), "").alias("audit")).withColumnRenamed("conversation", conversation)


def replay(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str | None, str | None]]:
    """Conversation, role and text of each repaired turn; each conversation starts with a null role.

    The rows of a conversation come in order, after one that holds its audit.
    """
    name, audit, done, at = None, "", 0, START

    def inserted() -> Iterator[tuple[str, str, str]]:
        nonlocal done, at
        while audit[done:done + 1] == "I":
            done, at = done + 1, ONWARD[at]
            yield name, ROLES[at], ""

    for batch in batches:
        for conversation, edits, role, text in zip(batch["name"], batch["audit"], batch["role"], batch["text"]):
            if role is None:
                yield from inserted()
                name, audit, done, at = conversation, edits, 0, START
                yield name, None, None
                continue
            yield from inserted()
            letter, done = audit[done], done + 1
            if letter == "K":
                at = FOLLOWS[at][role[0]]
                yield name, role, text
            elif letter == "R":
                at = ONWARD[at]
                yield name, ROLES[at], text
    yield from inserted()


def repaired(turns: DataFrame, found: DataFrame, write: Callable[[Iterator], Iterator[pd.DataFrame]], schema: str, columns: tuple[str, ...]) -> DataFrame:
    """Carry out the audits of ``found``: ``write`` gets the repaired turns of many conversations, one after the other.

    A conversation passes through one task, row by row, since each edit depends on the ones before.
    """
    rows = in_order(turns, *columns)
    name = F.to_json(F.struct("conversation")).alias("name")  # as text, since pandas turns whole numbers beside nulls into fractions
    headers = found.select(F.col(f"`{columns[0]}`").alias("conversation"), "audit").select(name, "audit")
    both = rows.select(name, *ORDER[1:], "text").unionByName(headers, allowMissingColumns=True)
    # a header has no role, and nulls come first
    return (both.repartition("name").sortWithinPartitions("name", F.col("audit").isNull(), *ORDER[1:]).select("name", "audit", "role", "text")
            .mapInPandas(lambda batches: write(replay(batches)), schema))


def repaired_turns(turns: DataFrame, found: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns: conversation, ``turn`` numbered from 0, role and text.  ``found`` comes from ``repairs`` of the same turns."""
    def write(rows: Iterator) -> Iterator[pd.DataFrame]:
        out, size, number = [], 0, 0
        for name, speaker, words in rows:
            if speaker is None:
                number = 0
                continue
            out.append((name, number, speaker, words))
            number, size = number + 1, size + len(words)
            if len(out) == 10_000 or size > 1 << 24:
                yield pd.DataFrame(out, columns=["name", "turn", "role", "text"])
                out, size = [], 0
        yield pd.DataFrame(out, columns=["name", "turn", "role", "text"])

    made = repaired(turns, found, write, "name string, turn bigint, role string, text string", (conversation, turn, role, text))
    return made.select(named(turns, conversation), F.col("turn").alias(turn), F.col("role").alias(role), F.col("text").alias(text))


def repaired_digests(turns: DataFrame, found: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """For each conversation the SHA-256 of its repaired turns, written ``role:text`` and joined by line feeds, as ``repaired_sha256``."""
    def write(rows: Iterator) -> Iterator[pd.DataFrame]:
        done, name, digest, between = [], None, None, b""
        for conversation, speaker, words in rows:
            if speaker is None:
                if digest:
                    done.append((name, digest.hexdigest()))
                if len(done) == 10_000:
                    yield pd.DataFrame(done, columns=["name", "repaired_sha256"])
                    done = []
                name, digest, between = conversation, hashlib.sha256(), b""
                continue
            digest.update(between + f"{speaker}:{words}".encode("utf-8", "surrogatepass"))
            between = b"\n"
        if digest:
            done.append((name, digest.hexdigest()))
        yield pd.DataFrame(done, columns=["name", "repaired_sha256"])

    made = repaired(turns, found, write, "name string, repaired_sha256 string", (conversation, turn, role, text))
    return made.select(named(turns, conversation), "repaired_sha256")


def named(turns: DataFrame, conversation: str) -> Column:
    """The conversation's own value again."""
    kind = turns.schema[conversation].dataType.simpleString()
    return F.from_json("name", f"conversation {kind}")["conversation"].alias(conversation)
