"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation opens with at most one system turn and then alternates
user and assistant, ending with the assistant. Turns without text and repeated
turns have to go. Every turn can be kept (cost 0), given the other role (1) or
deleted (2), an empty turn can be inserted anywhere (5), and keeping a turn
that breaks off costs 5 more. Of the cheapest sets of edits the one whose
letters (D, I, K, R) come first in ASCII order is taken.

A depth-first branch and bound finds them. It runs on one letter a turn, in
parts of 256 turn numbers. For a conversation of several parts it solves
each part for every state the conversation can be in at its borders, and a last
step chains the parts. So a conversation of any length is spread over the
cluster; only its letters, never its texts, come together in one task.

Rows without ``conv_id`` form one conversation. A missing role or text counts as
one space, turns without a number come first, and rows of the same turn are
ordered by role and text digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import stored

# Turn numbers that agree in all but this many low bits form a part.
PART_BITS = 8
WHITE = " \t\n\x0b\f\r"
RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

# States: what the repaired conversation holds so far (nothing, or the last turn's role).
NOTHING = "^"
STATES = "^sua"
FOLLOWS = {"^s", "^u", "su", "ua", "au"}
# An edit script has one letter an edit: K keep, D delete, U or A change the role, u or a insert.
TO_AUDIT = str.maketrans("UAua", "RRII")

PLAN = "conv string, part long, script string, audit string, cost long, illegal long"


def _next_role(state: str) -> str:
    return "a" if state == "u" else "u"


def lower_bounds(roles: str, faults: str, last: bool) -> list[dict[str, int]]:
    """Per row and state: a cost that no way of finishing the rest can fall below.

    Every faulty turn costs a deletion at least. Of the sound turns, each pair of
    neighbours that cannot follow each other costs a change at least, as long as
    no turn is counted in two pairs.
    """
    base, pairs, pairs_after_next, following = 0, 0, 0, "." if last else "?"
    bounds = []
    for i in range(len(roles), -1, -1):
        if i < len(roles):
            if faults[i] != " ":
                base += DELETE
            else:
                if roles[i] == "x":
                    base += RETYPE
                found = max(pairs, _clash(roles[i], following) + pairs_after_next)
                pairs, pairs_after_next, following = found, pairs, roles[i]
        bounds.append({s: base + max(pairs, _clash(s, following) + pairs_after_next) for s in STATES})
    return bounds[::-1]


def _clash(left: str, right: str) -> int:
    """1 if the two cannot be neighbours; ``.`` is the end, ``?`` and ``x`` go with everything."""
    if right == ".":
        return int(left in "su")
    return int(not (left == "x" or right in "x?" or left + right in FOLLOWS))


def _edits(row: int, state: str, roles: str, faults: str, last: bool) -> list[tuple[str, int, int, str]]:
    """(script letter, cost, next row, next state) of every edit possible here, in ASCII order of the audit."""
    role = _next_role(state)
    if row == len(roles):
        return [(role, INSERT, row, role)] if last else []
    found = [("D", DELETE, row + 1, state), (role, INSERT, row, role)]
    if faults[row] in " t":
        extra = BROKEN_OFF if faults[row] == "t" else 0
        if state + roles[row] in FOLLOWS:
            found.append(("K", extra, row + 1, roles[row]))
        if roles[row] != role:
            found.append((role.upper(), RETYPE + extra, row + 1, role))
    return found


def cheapest_edits(roles: str, faults: str, entry: str, goals: str, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that lead from state ``entry`` to one of ``goals``, as (cost, script).

    Two depth-first searches with an explicit stack. The first tries cheap edits
    first and proves the least cost. The second tries edits in ASCII order, so the
    first script it completes at that cost is the wanted one. Both cut branches
    whose cost plus lower bound passes the incumbent, and those that reach a row
    and state no cheaper than an earlier branch did.
    """
    bounds = lower_bounds(roles, faults, last)
    n = len(roles)

    incumbent = None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, entry, 0)]
    while stack:
        row, state, cost = stack.pop()
        if incumbent is not None and cost + bounds[row][state] >= incumbent or cost >= reached.get((row, state), cost + 1):
            continue
        reached[row, state] = cost
        if row == n and state in goals:
            incumbent = cost
            continue
        ahead = [(cost + c + bounds[r][s], r, s, cost + c) for _, c, r, s in _edits(row, state, roles, faults, last)]
        stack.extend((r, s, c) for _, r, s, c in sorted(ahead, reverse=True))
    if incumbent is None:
        return None

    reached = {}
    path = [(0, entry, 0, 0, "")]
    script: list[str] = []
    while path:
        row, state, cost, depth, letter = path.pop()
        if cost + bounds[row][state] > incumbent or cost >= reached.get((row, state), cost + 1):
            continue
        reached[row, state] = cost
        del script[max(depth - 1, 0) :]
        script.append(letter)
        if row == n and state in goals:
            return cost, "".join(script)
        path.extend((r, s, cost + c, depth + 1, e) for e, c, r, s in reversed(_edits(row, state, roles, faults, last)))
    raise AssertionError("the least cost has no script")


@lru_cache(maxsize=50_000)
def crossings(roles: str, faults: str, first: bool, last: bool) -> tuple[tuple[str, str, int, str], ...]:
    """(entry, exit, cost, script) for every pair of states between which this part can be repaired."""
    found = []
    for entry in NOTHING if first else STATES:
        for goals in ("^a",) if last else STATES:
            best = cheapest_edits(roles, faults, entry, goals, last)
            if best:
                found.append((entry, goals[0], *best))
    return tuple(found)


def chain_parts(parts: list[list[tuple[str, str, int, str]]]) -> list[tuple[int, str]]:
    """One crossing of each part, as (cost, script), which together are the cheapest edits of the conversation.

    Two scripts of a part never begin alike up to the end of the shorter one, so
    ties are settled within the part.
    """
    rest = {NOTHING: 0}
    chosen = []
    for options in reversed(parts):
        best: dict[str, tuple] = {}
        for entry, leave, cost, script in options:
            if leave in rest:
                key = (cost + rest[leave], script.translate(TO_AUDIT), leave, cost, script)
                best[entry] = min(best.get(entry, key), key)
        chosen.append(best)
        rest = {entry: key[0] for entry, key in best.items()}
    state, out = NOTHING, []
    for best in reversed(chosen):
        _, _, state, cost, script = best[state]
        out.append((cost, script))
    return out


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with their conversation as text, their part, and an order within the turn."""
    return rows.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.shiftright(F.col("turn").cast("long"), PART_BITS), F.lit(-(1 << 60))).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def find_faults(rows: DataFrame) -> DataFrame:
    """Per part of a conversation: its turns' role initials and faults, one letter each, and its turn numbers.

    Faults: ``b`` no text but white space, ``d`` the same role and text came earlier, ``t`` the text
    does not end with a full stop, exclamation or question mark.
    """
    solid = F.rtrim("text", F.lit(WHITE))
    thin = _keyed(rows).select("conv", "part", "turn", "role", "digest", (solid == "").alias("blank"), F.right(solid, F.lit(1)).alias("final"))
    copies = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    fault = (
        F.when(F.col("blank"), "b")
        .when(F.row_number().over(copies) > 1, "d")
        .when(~F.col("final").isin(".", "!", "?"), "t")
        .otherwise(" ")
    )
    # Within a turn only the first of equal rows can be sound, so it comes first.
    order = F.struct(
        F.coalesce("turn", F.lit(0)).alias("turn"), "role", "digest", (F.col("fault") == "d").alias("later"), "initial", "fault"
    )
    turns = F.array_sort(F.collect_list(order))
    return (
        thin.withColumns({"fault": fault, "initial": _initial(F.col("role"))})
        .groupBy("conv", "part")
        .agg(
            turns.alias("turns"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
            F.count("turn").alias("numbered"),
        )
        .select(
            "conv",
            "part",
            F.array_join("turns.initial", "").alias("roles"),
            F.array_join("turns.fault", "").alias("faults"),
            "low",
            "high",
            F.when(F.col("numbered") > 0, F.size(F.array_distinct("turns.turn"))).otherwise(0).cast("long").alias("numbers"),
        )
    )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        found = [crossings(r["roles"], r["faults"], r["first"], r["last"]) for r in rows]
        out = {
            "conv": [r["conv"] for r in rows],
            "part": [r["part"] for r in rows],
            "roles": [r["roles"] for r in rows],
            "options": [[dict(zip(("entry", "leave", "cost", "script"), o)) for o in options] for options in found],
        }
        yield pa.RecordBatch.from_pydict(out, schema=SOLVED)


OPTION = pa.struct([("entry", pa.string()), ("leave", pa.string()), ("cost", pa.int64()), ("script", pa.string())])
SOLVED = pa.schema([("conv", pa.string()), ("part", pa.int64()), ("roles", pa.string()), ("options", pa.list_(OPTION))])
SOLVED_SQL = "conv string, part long, roles string, options array<struct<entry: string, leave: string, cost: long, script: string>>"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The parts of each conversation together, from batches sorted by conversation."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["conv"] != row["conv"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    names = ["conv", "part", "script", "audit", "cost", "illegal"]
    for parts in _conversations(batches):
        chosen = chain_parts([[tuple(o.values()) for o in p["options"]] for p in parts])
        before = ""
        for part, (cost, script) in zip(parts, chosen):
            seen = before + part["roles"]
            illegal = sum(a + b not in FOLLOWS for a, b in zip(seen, seen[1:]))
            before = seen[-1:]
            out.append((part["conv"], part["part"], script, script.translate(TO_AUDIT), cost, illegal))
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out])
            out = []
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out])


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per part of a conversation: the edits of its turns, their cost, and how many neighbours broke the order."""
    n = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = Window.partitionBy("conv").orderBy("part")
    placed = faults.select(
        "conv",
        "part",
        "roles",
        "faults",
        F.lag("part").over(ends).isNull().alias("first"),
        F.lead("part").over(ends).isNull().alias("last"),
    )
    solved = placed.repartition(n, "conv", "part").mapInArrow(_solve, SOLVED_SQL)
    return solved.repartition(n, "conv").sortWithinPartitions("conv", "part").mapInArrow(_chain, PLAN)


def repair_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns: (``conv``, ``part``, ``at``, ``nth``, ``role``, ``text``), in that order within a conversation."""
    order = Window.partitionBy("conv", "part").orderBy("turn", "role", "digest")
    placed = _keyed(rows).withColumn("at", F.row_number().over(order)).drop("turn", "digest")
    edits = F.regexp_extract_all("script", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    own = placed.join(plan.select("conv", "part", edits.alias("edits")), ["conv", "part"])
    letters = own.select("conv", "part", "at", "role", "text", F.posexplode(F.split(F.element_at("edits", F.col("at")), "")).alias("nth", "edit"))
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return letters.filter("edit NOT IN ('D', '')").select(
        "conv", "part", "at", "nth", new_role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            line = f"{row['role']}:{row['text']}".encode()
            if row["conv"] == conv:
                running.update(b"\n" + line)
                continue
            if running:
                done.append((conv, running.hexdigest()))
            conv, running = row["conv"], hashlib.sha256(line)
        yield pa.RecordBatch.from_pydict({"conv": [d[0] for d in done], "sha256": [d[1] for d in done]}, schema=DIGEST)
    if running:
        yield pa.RecordBatch.from_pydict({"conv": [conv], "sha256": [running.hexdigest()]}, schema=DIGEST)


DIGEST = pa.schema([("conv", pa.string()), ("sha256", pa.string())])


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream, so its length does not matter."""
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = turns.repartition(n, "conv").sortWithinPartitions("conv", "part", "at", "nth")
    return dealt.select("conv", "role", "text").mapInArrow(_digest, "conv string, sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest edits with their cost, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the least and the greatest one.
    """
    faults = stored(find_faults(rows))
    plan = stored(plan_repairs(faults))
    count = {name: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))) for name, letter in
             (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
    found = faults.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[c.cast("long").alias(name) for name, c in count.items()],
    )
    done = plan.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"),
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    hashes = digest_turns(repair_turns(rows, plan))
    return (
        found.join(done, "conv")
        .join(hashes, "conv", "left")
        .select(
            F.when(F.col("conv") != "", F.col("conv")).cast(rows.schema["conv_id"].dataType).alias("conv_id"),
            "gaps",
            "blank",
            "duplicate",
            "truncated",
            "illegal",
            "cost",
            "audit",
            F.coalesce("sha256", nothing).alias("repaired_sha256"),
        )
    )
