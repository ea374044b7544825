"""Repair the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn and then goes user, assistant, user, assistant and so on. Its turns may
be kept, given another role, deleted, or joined by empty ones. What a turn can become depends on its role and fault alone,
so a conversation is a string of a few symbols, and many conversations share long parts of it. Re-Pair gives each pair of
symbols that keeps coming back a symbol of its own. Each symbol has one matrix: the cheapest edits that lead from any state
of a sound conversation to any other. A pair's matrix is the min-plus product of its parts', worked out once for all
conversations that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What an undeleted turn costs more whose text breaks off.
TRUNCATED_COST = 5
#: States by the last role: none yet, system, user, assistant. A conversation may end in the first and the last.
STATES, FINAL = "-sua", (0, 3)
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {"u": "user", "a": "assistant"}
#: Symbols: role initials (o: any other), in capitals where the text breaks off, and x for a turn that must go.
SYMBOLS = "suaoSUAOx"
#: A pair gets a symbol of its own when it occurs this often.
LEAST_USES = 4
_LEAF, _PRIME = 64, (1 << 61) - 1


class Rope:
    """A string put together from others without copying them; equal parts are known by their checksums."""

    __slots__ = ("checksum", "left", "length", "right", "text")

    def __init__(self, text: str | None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is not None:
            self.length, self.checksum = len(text), int.from_bytes(text.encode()) % _PRIME
        else:
            self.length = left.length + right.length
            self.checksum = (left.checksum * pow(256, right.length, _PRIME) + right.checksum) % _PRIME

    def __add__(self, other: Rope) -> Rope:
        if not self.length or not other.length:
            return self if self.length else other
        if self.length + other.length <= _LEAF:
            return Rope(self.text + other.text)
        return Rope(None, self, other)

    def __str__(self) -> str:
        parts, stack = [], [self]
        while stack:
            rope = stack.pop()
            if rope.text is None:
                stack += [rope.right, rope.left]
            else:
                parts.append(rope.text)
        return "".join(parts)

    def __lt__(self, other: Rope) -> bool:
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x.length == y.length and x.checksum == y.checksum:
                continue
            if x.text is not None and y.text is not None:
                n = min(x.length, y.length)
                if x.text[:n] != y.text[:n]:
                    return x.text < y.text
                for rope, stack in ((x, a), (y, b)):
                    if rope.length > n:
                        stack.append(Rope(rope.text[n:]))
            elif y.text is not None or (x.text is None and x.length >= y.length):
                a += [x.right, x.left]
                b.append(y)
            else:
                a.append(x)
                b += [y.right, y.left]
        return bool(b)


Matrix = list[list[tuple[int, Rope] | None]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest way over both from each state to each; of equally cheap edits, the least as text."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i, row in enumerate(first):
        for j in range(4):
            best = None
            for k, a in enumerate(row):
                b = second[k][j] if a else None
                if b and (best is None or a[0] + b[0] <= best[0]):
                    edits = a[1] + b[1]
                    if best is None or a[0] + b[0] < best[0] or edits < best[1]:
                        best = (a[0] + b[0], edits)
            out[i][j] = best
    return out


def _inserted() -> Matrix:
    """Up to two new turns; more never help, as two lead from each state to every state that can be reached."""
    one: Matrix = [[None] * 4 for _ in range(4)]
    for i in range(4):
        one[i][i] = (0, Rope(""))
        for role in ROLES:
            if i in MOVES[role]:
                one[i][MOVES[role][i]] = (COSTS[INSERT], Rope(INSERT))
    return product(one, one)


def _symbol(symbol: str, inserted: Matrix) -> Matrix:
    """One turn and what may be inserted after it."""
    step: Matrix = [[None] * 4 for _ in range(4)]
    more = TRUNCATED_COST if symbol.isupper() else 0
    for i in range(4):
        ways = [(COSTS[DELETE], DELETE, i)]
        if symbol != "x":
            ways += [(COSTS[REROLE] + more, REROLE, MOVES[role][i]) for role in ROLES if i in MOVES[role]]
            own = MOVES.get(symbol.lower(), {})
            ways += [(COSTS[KEEP] + more, KEEP, own[i])] if i in own else []
        for cost, edit, j in ways:
            if step[i][j] is None or (cost, edit) < (step[i][j][0], step[i][j][1].text):
                step[i][j] = (cost, Rope(edit))
    return product(step, inserted)


def re_pair(symbols: np.ndarray, n_symbols: int, least: int = LEAST_USES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Give the most frequent pair of neighbours a symbol of its own, again and again.

    Returns the shortened sequence and the pair of each new symbol, numbered from ``n_symbols`` on. Negative symbols
    stand between sequences and are in no pair.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        n = n_symbols + len(rules)
        codes = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * n + symbols[1:], -1)
        pairs, uses = np.unique(codes[codes >= 0], return_counts=True)
        if not len(pairs) or uses.max() < least:
            break
        a, b = divmod(int(pairs[uses.argmax()]), n)
        at = np.flatnonzero(codes == a * n + b)
        if a == b:  # of overlapping pairs in a run take every second
            run = np.append(True, np.diff(at) > 1)
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = n
        symbols = np.delete(symbols, at + 1)
        rules.append((a, b))
    return symbols, rules


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """(cost, edits) for each string of SYMBOLS: K, R, D per turn and I per inserted one, in order."""
    inserted = _inserted()
    matrices = [_symbol(symbol, inserted) for symbol in SYMBOLS]
    number = np.zeros(128, np.int64)
    number[[ord(s) for s in SYMBOLS]] = np.arange(len(SYMBOLS))
    number[ord("\n")] = -1
    flat = number[np.frombuffer("\n".join(conversations).encode("ascii"), np.uint8)]
    short, rules = re_pair(flat, len(SYMBOLS))
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    found = []
    for part in np.split(short, np.flatnonzero(short < 0)):
        row = [inserted, *(matrices[s] for s in part.tolist() if s >= 0)]
        while len(row) > 1:  # by halves, so that ropes stay shallow
            row = [product(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
        cost, edits = min((row[0][0][j] for j in FINAL if row[0][0][j]), key=lambda way: (way[0], str(way[1])))
        found.append((cost, str(edits)))
    return found


def _new_turns(symbols: str, edits: str) -> list[dict]:
    """The turns that stay or are new: the place of the old turn and, unless it stays as it is, the role."""
    turns, place, state = [], 0, 0
    for edit in edits:
        place += edit != INSERT
        if edit == DELETE:
            continue
        if edit == KEEP and symbols[place - 1].lower() == "s":
            state, role = 1, None
        else:
            role = "a" if state == 2 else "u"
            state = MOVES[role][state]
        turns.append({"place": None if edit == INSERT else place, "role": None if edit == KEEP else ROLES[role]})
    return turns


def _judged(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Number the turns of each conversation and find each one's first fault."""
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    in_order = [F.asc_nulls_first("turn"), "role", "text"]
    order, same = Window.partitionBy("id").orderBy(*in_order), Window.partitionBy("id", "role", "text").orderBy(*in_order)
    initial = F.left("role", F.lit(1))
    return rows.withColumns({
        "place": F.row_number().over(order), "initial": initial,
        "illegal": ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
        "fault": F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")})


def repair(turns: DataFrame, also: DataFrame | None = None, conversation_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(what is wrong with each conversation and how it is mended, the mended turns).

    The first has a row per conversation: ``gaps`` (numbers missing between its turns), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the edits in order: K(eep), R(ole changed), D(elete), I(nsert). The second has ``place`` (from 1), ``role``
    and ``text`` of each turn after the repair. ``also`` names conversations that may have no turn; they need no repair.

    Turns go by number, null first, those with the same number by role and text. A null role or text is empty. Repeated
    rows are duplicate turns. Roles count by their first letter. A conversation is read in one task, which sorts it on
    disk if need be; its row holds a letter a turn, not its text. An empty table gives empty results.
    """
    judged = stored(_judged(turns, conversation_col, turn_col, role_col, text_col), "judged-turns")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNull(), letter).otherwise("x")
    found = judged.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))),
                                 lambda t: t["symbol"]), "").alias("symbols"))
    counts = [f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    kept = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch["symbols"].dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            edits = cheapest_edits(distinct) if distinct else []
            places = coded.indices
            columns = [pa.array([cost for cost, _ in edits], pa.int64()), pa.array([audit for _, audit in edits], pa.string()),
                       pa.array([_new_turns(s, audit) for s, (_, audit) in zip(distinct, edits)], kept)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(c.take(places) for c in columns)],
                                             [*batch.schema.names[:-1], "cost", "audit", "turns"])
    plans = stored(found.mapInArrow(plan, ", ".join([
        f"id {dict(found.dtypes)['id']}", *counts, "cost long", "audit string", "turns array<struct<place:int,role:string>>"])),
        "repair-plans")
    new = plans.select("id", F.posexplode("turns").alias("at", "new")).select(
        "id", (F.col("at") + 1).alias("at"), "new.place", F.col("new.role").alias("new_role"))
    mended = new.join(judged.select("id", "place", "role", "text"), ["id", "place"], "left").select(
        F.col("id").alias(conversation_col), F.col("at").alias("place"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    report = plans.drop("turns")
    if also is not None:
        ids = also.select(F.col(conversation_col).alias("id")).distinct()
        report = ids.join(report, "id", "left").fillna(0, [c.split()[0] for c in counts] + ["cost"]).fillna("", ["audit"])
    return report.withColumnRenamed("id", conversation_col), mended
