"""The tree of all conversations' common beginnings, from radix trees over ranges of them.

A turn becomes an id of fixed width, a conversation the string of its turns' ids. The strings are sorted over the
cluster, and each task builds a radix tree of its range. Only byte depths where a turn ends give a node. A beginning
that lies on the border of two ranges comes from both and is put together afterwards. As a node's conversations lie next
to each other in the sorted order, totals below a node are differences of running totals; no step goes level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.radix import RadixTree
from claimflow.llm.tables import stored

#: Bytes of a turn's id: two hashes of its role and text, and its number of words.
HASHES, WIDTH = 16, 20
#: Conversation ids listed in one row.
LISTED = 50_000
PARTIAL = ("part int, node binary, parent binary, depth int, words long, first long, last long, n long, least long, "
           "place long, ids string")
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
PARTIAL_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in PARTIAL.split(", "))])


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.hex(value), digits, "0")


def _sorted_keys(turns: DataFrame, also: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(id, key): every conversation's turn ids one after the other, sorted by key and id over the cluster."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+"))
    coded = turns.select(F.col(conversation).cast("long").alias("id"), F.struct(F.col(turn).alias("turn"), F.concat(
        _hex(F.xxhash64(*said), 16), _hex(F.xxhash64(F.lit(1), *said), 16), _hex(words, 8)).alias("code")).alias("turn"))
    if also is not None:
        coded = coded.unionByName(also.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    keys = coded.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return (keys.select("id", F.unhex(F.array_join(F.transform("turns", lambda t: t["code"]), "")).alias("key"))
            .repartitionByRange("key", "id").sortWithinPartitions("key", "id"))


def _nodes_of(part: int, rows: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
    """The nodes of one sorted range, and for each conversation text the ids that have it, in rows of LISTED."""
    tree, key, ids = RadixTree(), None, []
    lists: list[tuple[bytes, int, list[int]]] = []
    for id_, next_key in rows:
        if next_key != key:
            key, value = next_key, [0, id_]
            tree.insert(key, value)
            lists.append((key, 0, []))
        elif len(lists[-1][2]) == LISTED:
            yield from _listed(part, [lists.pop()])
            lists.append((key, value[0], []))
        value[0] += 1
        lists[-1][2].append(id_)
        if len(lists) > LISTED:
            yield from _listed(part, lists[:-1])
            del lists[:-1]
    yield from _listed(part, lists)

    made, open_ = 0, []  # open_: (nodes not finished, hash of the last one, bytes since, conversations, smallest id)
    for node, entered in tree.walk():
        if entered:
            above, rest = (open_[-1][1], open_[-1][2] + node.path) if open_ else (b"", b"")
            nodes = [] if open_ else [{"node": b"", "parent": None, "depth": 0, "words": 0}]
            depth = open_[-1][5] if open_ else 0
            whole = len(rest) // WIDTH * WIDTH
            for at in range(0, whole, WIDTH):
                turn, depth = rest[at:at + WIDTH], depth + 1
                name = blake2b(above + turn, digest_size=16).digest()
                nodes.append({"node": name, "parent": above, "depth": depth, "words": int.from_bytes(turn[HASHES:])})
                above = name
            n, least = node.value or (0, None)
            open_.append([nodes, above, rest[whole:], n, least, depth, made])
            made += node.value is not None
        else:
            nodes, _, _, n, least, _, first = open_.pop()
            for row in nodes:
                yield {"part": part, **row, "first": first, "last": made - 1, "n": n, "least": least}
            if open_:
                open_[-1][3] += n
                open_[-1][4] = least if open_[-1][4] is None else min(least, open_[-1][4])


def _listed(part: int, lists: list[tuple[bytes, int, list[int]]]) -> Iterator[dict]:
    for key, place, ids in lists:
        name = b""
        for at in range(0, len(key), WIDTH):
            name = blake2b(name + key[at:at + WIDTH], digest_size=16).digest()
        yield {"part": part, "node": name, "place": place, "ids": ",".join(map(str, ids))}


def _checksums(lists: DataFrame) -> DataFrame:
    """(node, ends_sha256): the checksum of all ids listed for a node, whose rows are read one after the other."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if name == node:
                    total.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append({"node": node, "ends_sha256": total.hexdigest()})
                node, total = name, sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": total.hexdigest()}], schema)
    ordered = lists.repartition("node").sortWithinPartitions("node", "part", "place").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _with_totals(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves`` and ``saved_tokens``, totals over each node and all below it."""
    sums = {"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0), "saved_tokens": (F.col("n") - 1) * F.col("words")}
    so_far = Window.partitionBy("part").orderBy("first", "depth").rowsBetween(Window.unboundedPreceding, 0)
    nodes = stored(nodes.withColumns({f"own_{c}": v for c, v in sums.items()}).withColumns(
        {f"to_{c}": F.sum(f"own_{c}").over(so_far) for c in sums}), "prefix-totals")
    # One row per range of the sorted conversations.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = nodes.select(F.col("part").alias("range")).unionAll(nodes.select("last_part")).groupBy("range").count().drop("count")
    per_range = nodes.groupBy(F.col("part").alias("range")).agg(*[F.max(f"to_{c}").alias(c) for c in sums])
    bases = stored(ranges.join(per_range, "range", "left").select(
        "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"base_{c}") for c in sums]), "prefix-ranges")
    ends = nodes.groupBy(F.col("part").alias("last_part"), F.col("first").alias("last")).agg(
        *[F.max(f"to_{c}").alias(f"end_{c}") for c in sums])
    last_bases = bases.toDF("last_part", *[f"last_{c}" for c in sums])
    return (nodes.join(ends, ["last_part", "last"], "left").join(bases.withColumnRenamed("range", "part"), "part")
            .join(last_bases, "last_part").withColumns({
                c: F.col(f"last_{c}") + F.coalesce(f"end_{c}", F.lit(0))
                - (F.col(f"base_{c}") + F.col(f"to_{c}") - F.col(f"own_{c}")) for c in sums}))


def prefix_tree(turns: DataFrame, also: DataFrame | None = None, conversation_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning (the first d turns) of the conversations, from the root (d = 0) down.

    Returns the smallest id that begins so (under the name of ``conversation_col``), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in the subtree that nothing continues), ``saved_tokens`` (words
    that the subtree needn't repeat) and ``ends_sha256``, a checksum of the ids, ascending and joined by commas, that end
    there. ``also`` names conversations that may have no turn; they end at the root.

    Ids are read as longs. Turns go by number, null first, those with the same number in a fixed order. A null role or
    text is empty. Repeated rows are repeated turns. A conversation must fit a row with 20 bytes a turn, its text needn't.
    An empty table gives an empty result.
    """
    keys = _sorted_keys(turns, also, conversation_col, turn_col, role_col, text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = (row for batch in batches for row in zip(batch["id"].to_pylist(), batch["key"].to_pylist()))
        first = next(rows, None)
        made: list[dict] = []
        if first is not None:
            for row in _nodes_of(TaskContext.get().partitionId(), (r for part in ([first], rows) for r in part)):
                made.append(row)
                if len(made) == 10_000:
                    yield pa.RecordBatch.from_pylist(made, PARTIAL_SCHEMA)
                    made = []
        yield pa.RecordBatch.from_pylist(made, PARTIAL_SCHEMA)
    partial = stored(keys.mapInArrow(build, PARTIAL), "prefix-ranges")
    start, end = F.min(F.struct("part", "first")), F.max(F.struct("part", "last"))
    nodes = stored(partial.filter("depth is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        start.alias("start"), end.alias("end"), F.sum("n").alias("n"), F.min("least").alias("least")).select(
        "node", "parent", "depth", "words", "n", "least", "start.part", "start.first",
        F.col("end.part").alias("last_part"), "end.last"), "prefix-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias("parent_conv_id"))
    ends = _checksums(partial.filter("ids is not null").select("node", "part", "place", "ids"))
    return (_with_totals(counted).join(parents, "parent", "left").join(ends, "node", "left")
            .select(F.col("least").alias(conversation_col), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                    F.col("n").alias("n_convs"), "n_children", F.col("n_leaves").cast("long").alias("n_leaves"), "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
