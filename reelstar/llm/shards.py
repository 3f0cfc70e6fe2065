"""Sharding indivisible groups into shards of near-equal bytes.

Karmarkar-Karp differencing: start with every group as a partition of its own
(its bytes in one shard, nothing in the others), then again and again take the
two partial partitions with the largest spread and join them oppositely
ordered, the fullest shard of one onto the emptiest of the other, until one is
left. A combined partition is itself something to combine, so the work splits
into a tree: blocks of groups are differenced in parallel, then the blocks'
partitions are differenced in their turn.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.numbering import ROWS_PER_PARTITION, number_large
from reelstar.session import scratch_folder

GROUPS_PER_BLOCK = 20_000
FANOUT = 2_000


def difference(loads: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions, each a list of loads of equal length.

    Returns the loads of the combined partition, and for each input the shard
    of the combined partition that each of its own shards went to. Ties go by
    position in ``loads``.
    """
    width = len(loads[0])
    nodes = [(list(x), None) for x in loads]  # loads, (left, right, where left's shards went)
    heap = [(min(x) - max(x), i) for i, x in enumerate(loads)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left = heapq.heappop(heap)
        _, right = heap[0]
        a, b = nodes[left][0], nodes[right][0]
        fullest = sorted(range(width), key=a.__getitem__, reverse=True)
        emptiest = sorted(range(width), key=b.__getitem__)
        joined, partner = a.copy(), [0] * width
        for i, j in zip(fullest, emptiest, strict=True):
            joined[i] += b[j]
            partner[j] = i
        nodes.append((joined, (left, right, partner)))
        heapq.heapreplace(heap, (min(joined) - max(joined), len(nodes) - 1))
    # Shards keep the left part's numbers in a join, so only the right part's
    # numbers have to be followed from the last join down.
    went: list[list[int]] = [[]] * len(nodes)
    went[heap[0][1]] = list(range(width))
    for node in range(len(nodes) - 1, len(loads) - 1, -1):
        left, right, partner = nodes[node][1]
        went[left] = went[node]
        went[right] = [went[node][i] for i in partner]
    return nodes[heap[0][1]][0], went[: len(loads)]


def balance_groups(groups: DataFrame, shards: int, groups_per_block: int = GROUPS_PER_BLOCK, fanout: int = FANOUT) -> DataFrame:
    """Shard of each group: ``groups`` has ``group`` (distinct, not null) and
    ``bytes``; the result has ``group`` and ``shard`` from 0.

    A task differences ``groups_per_block`` groups or ``fanout`` blocks at a
    time, whatever the size of the table.
    """
    spark = groups.sparkSession
    root = scratch_folder(spark, "shards")
    groups.withColumn("_hash", F.xxhash64("group")).write.parquet(f"{root}/groups")
    staged = spark.read.parquet(f"{root}/groups")
    blocks = max(1, -(-staged.count() // groups_per_block))

    def split_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "group"])
        _, went = difference([[int(n)] + [0] * (shards - 1) for n in rows["bytes"]])
        return rows.assign(part=[w[0] for w in went])[["block", "group", "bytes", "part"]]

    (
        staged.withColumn("block", F.pmod("_hash", F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(split_block, "block long, group string, bytes long, part int")
        .write.parquet(f"{root}/level-0")
    )
    placed = spark.read.parquet(f"{root}/level-0")
    # One row for each block: the loads of its shards.
    parts = placed.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
    loads = parts.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("part", "bytes"))).alias("found")).select(
        "block", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.coalesce(F.col("found")[i.cast("int")], F.lit(0).cast("long"))).alias("loads")
    )
    level = 0
    while blocks > 1:
        level += 1
        blocks = -(-blocks // fanout)

        def join_blocks(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("block")
            joined, went = difference([[int(n) for n in x] for x in rows["loads"]])
            return pd.DataFrame({"block": rows["block"], "above": rows["above"], "went": went, "loads": [joined] * len(rows)})

        (
            loads.withColumn("above", F.pmod("block", F.lit(blocks)))
            .groupBy("above")
            .applyInPandas(join_blocks, "block long, above long, went array<int>, loads array<long>")
            .write.parquet(f"{root}/level-{level}")
        )
        joined = spark.read.parquet(f"{root}/level-{level}")
        loads = joined.groupBy(F.col("above").alias("block")).agg(F.first("loads").alias("loads"))
        placed = placed.join(joined.select("block", "above", "went"), "block").select(
            F.col("above").alias("block"), "group", F.col("went")[F.col("part")].alias("part")
        )
    return placed.select("group", F.col("part").alias("shard"))


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its
    shard, gapless from 0.

    ``rows`` has ``group`` (text, not null; rows of one group stay together)
    and ``size`` in bytes. Shards come out as even as indivisible groups allow.
    Slots follow ``group`` and then the other columns, so repeated rows are
    interchangeable. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    shard_of = balance_groups(rows.groupBy("group").agg(F.sum("size").alias("bytes")), shards)
    placed = rows.join(shard_of, "group")
    order = [F.col(c) for c in ("shard", "group", *(c for c in rows.columns if c != "group"))]
    numbered = number_large(
        placed, order, "_number", scratch_folder(rows.sparkSession, "slots"),
        max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_PARTITION),
    )
    # One row for each shard.
    first = numbered.groupBy("shard").agg(F.min("_number").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").withColumn("slot", F.col("_number") - F.col("_first")).drop("_number", "_first")
