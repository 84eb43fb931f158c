"""Resharding that moves as few bytes as possible.

Documents lie in old shards of any sizes and shall fill new ones to given capacities. How many
bytes go from each old shard to each new one is a minimum-cost flow: bytes that stay where
they are cost nothing, others one each. Whole files fill the flows as far as they fit. Files that
stay aren't touched again, files that move are copied, and the few that no flow has room for
are cut into blocks by hash, which fill up the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.sources.scratch import materialize

#: Blocks that cut files of all old shards together are split into. Their sizes pass through the
#: driver and their places go to every task, so this bounds both.
BLOCKS = 1 << 16


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """Units to send from each origin to each destination so that all supply is placed, no
    capacity exceeded and the summed cost least. Sends along the cheapest path left, which may
    take back what an earlier path sent, until all is placed."""
    if sum(supply) > sum(capacity):
        raise ValueError("the capacities don't hold the supply")
    flow = [[0] * len(capacity) for _ in supply]
    left, free = list(supply), list(capacity)
    while any(left):
        # Cheapest way to each destination: from an origin with units left, or by moving
        # units of another origin on to it.
        reach = [min(((cost[i][j], i, None) for i in range(len(supply)) if left[i]), key=lambda x: x[0]) for j in range(len(capacity))]
        changed = True
        while changed:
            changed = False
            for i, row in enumerate(flow):
                for j, sent in enumerate(row):
                    if sent:
                        for to in range(len(capacity)):
                            price = reach[j][0] - cost[i][j] + cost[i][to]
                            if price < reach[to][0]:
                                reach[to], changed = (price, i, j), True
        end = min((j for j in range(len(capacity)) if free[j]), key=lambda j: reach[j][0])
        path, at = [], end
        while at is not None:
            _, origin, before = reach[at]
            path.append((origin, at, before))
            at = before
        start = path[-1][0]
        units = min([left[start], free[end], *(flow[i][before] for i, _, before in path if before is not None)])
        for i, to, before in path:
            flow[i][to] += units
            if before is not None:
                flow[i][before] -= units
        left[start] -= units
        free[end] -= units
    return flow


def _place_files(files: dict[str, int], flow: Sequence[int]) -> tuple[dict[str, int], list[int]]:
    """New shard of each file of an old shard that fits into a flow, the largest files first, and the
    bytes still due to each new shard."""
    due, placed = list(flow), {}
    for file, size in sorted(files.items(), key=lambda x: (-x[1], x[0])):
        to = max(range(len(due)), key=lambda j: due[j])
        if size <= due[to]:
            placed[file] = to
            due[to] -= size
    return placed, due


def _place_blocks(blocks: dict[int, int], flow: Sequence[int], over: list[int]) -> dict[int, int]:
    """New shard of each block of an old shard's cut files: the largest blocks first, each to where most
    bytes are still due. ``over`` has the bytes each new shard got beyond its flows so far."""
    due = [sent - over[j] if sent else None for j, sent in enumerate(flow)]
    placed = {}
    for block, size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        to = max((j for j, d in enumerate(due) if d is not None), key=lambda j: due[j])
        placed[block] = to
        due[to] -= size
    for j, d in enumerate(due):
        if d is not None:
            over[j] = -d
    return placed


def reshard(docs: DataFrame, old_shard: Column, capacities: Sequence[float], location: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Lays ``docs`` out in their old shards and moves them on to new ones, one for each of
    ``capacities`` (shares of all bytes). Returns what the new shards hold: ``row`` (the columns of
    ``docs``), ``size``, ``old_shard`` (as text), ``moved``, ``shard``, ``slot`` (the row's place in its shard
    from 0) and ``rewritten`` (whether its file was written anew).

    All files are Parquet in the new folder ``location``: the old shards in ``before``, and in
    ``after`` what had to be written anew.

    A document's size is that of its UTF-8 text plus 1; a NULL text has none but that. The largest
    old shards keep their places, one in each new shard. Shards miss their capacity by less than
    a block, that is a document or a small share of the files that are cut. A NULL ``old_shard``
    is a shard of its own.
    """
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1
    name = F.coalesce(F.concat(F.lit("="), old_shard.cast("string")), F.lit(""))
    spark = docs.sparkSession
    names = sorted(r.name for r in docs.select(name.alias("name")).distinct().limit(BLOCKS + 1).collect())
    if len(names) > BLOCKS:
        raise ValueError(f"more than {BLOCKS} old shards")
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "old int, name string"))
    named = docs.select(F.struct("*").alias("row"), name.alias("name"), F.xxhash64(key, text).alias("hash"), size.alias("size"))
    laid_out = _stored(named.join(numbers, "name").select("row", "name", "hash", "size", "old"), "old", f"{location}/before")

    files: list[dict[str, int]] = [{} for _ in names]
    for r in laid_out.groupBy("old", "file").agg(F.sum("size").alias("size")).collect():
        files[r.old][r.file] = r["size"]
    old = sorted(range(len(names)), key=lambda n: (-sum(files[n].values()), n))
    supply = [sum(files[n].values()) for n in old]
    shares = [sum(capacities[: j + 1]) / sum(capacities) for j in range(len(capacities))]
    ends = [0, *(round(sum(supply) * s) for s in shares)]
    flow = cheapest_flow(supply, [b - a for a, b in zip(ends, ends[1:], strict=False)], [[int(i != j) for j in range(len(capacities))] for i in range(len(old))])

    whole, due = zip(*(_place_files(files[n], flow[i]) for i, n in enumerate(old)), strict=True) if old else ((), ())
    staying = [f for i, placed in enumerate(whole) for f, to in placed.items() if to == i]
    moving = [(f, to) for i, placed in enumerate(whole) for f, to in placed.items() if to != i]
    cut = [f for i, n in enumerate(old) for f in files[n] if f not in whole[i]]

    each = 1 << (BLOCKS // max(1, len(old))).bit_length() - 1
    pieces = laid_out.where(F.col("file").isin(cut)).withColumn("block", F.pmod("hash", F.lit(each)).cast("int"))
    blocks: list[dict[int, int]] = [{} for _ in names]
    for r in pieces.groupBy("old", "block").agg(F.sum("size").alias("size")).collect():
        blocks[r.old][r.block] = r["size"]
    over = [0] * len(capacities)
    plan = [(n, block, to, i != to) for i, n in enumerate(old) for block, to in _place_blocks(blocks[n], due[i], over).items()]

    columns = ["row", "name", "size", "moved", "shard"]
    file_places = F.broadcast(spark.createDataFrame(moving, "file string, shard int"))
    block_places = F.broadcast(spark.createDataFrame(plan, "old int, block int, shard int, moved boolean"))
    copied = laid_out.where(F.col("file").isin([f for f, _ in moving])).join(file_places, "file").withColumn("moved", F.lit(True))
    written = copied.select(columns).union(pieces.join(block_places, ["old", "block"]).select(columns))
    anew = _stored(written, "shard", f"{location}/after").withColumn("rewritten", F.lit(True))

    # Only the first old shards have a new one of their own to stay in.
    own = F.coalesce(F.lit(None).cast("int"), *(F.when(F.col("old") == n, i) for i, n in enumerate(old[: len(capacities)])))
    kept = laid_out.where(F.col("file").isin(staying)).withColumns({"shard": own, "moved": F.lit(False), "rewritten": F.lit(False)})
    return _slotted(anew.unionByName(kept.select(anew.columns)))


def _stored(rows: DataFrame, folder: str, location: str) -> DataFrame:
    """``rows`` written with a subfolder per value of ``folder``, with the ``file`` that each is in and its ``index`` there."""
    rows.write.partitionBy(folder).parquet(location)
    read = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return read.select(*rows.columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))


def _slotted(shards: DataFrame) -> DataFrame:
    """Numbers the rows of each shard in the order of its files, from the rows per file."""
    ends = shards.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that its size is known and the documents needn't be shuffled to meet it.
    starts = materialize(ends.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "file-starts")
    return shards.join(starts, "file").select(
        "row", "size", F.when(F.col("name") != "", F.substring("name", 2, 1 << 30)).alias("old_shard"), "moved",
        "shard", (F.col("start") + F.col("index")).alias("slot"), "rewritten",
    )
