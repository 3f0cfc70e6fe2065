"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is a bag of shingles, each with the number of times it occurs, and
two documents are near duplicates if the shared part of their bags is at least
``similarity`` of the whole. BagMinHash signatures find the candidates: their
entries agree with just that probability. Signatures are cut into bands, and
documents that agree on a band are candidates.

A band that thousands of documents share can't have all its pairs compared.
Neighbours in it are compared first, which joins most of a large group. What is
left are candidates of different classes. Two of those can only be near
duplicates if they share one of their rarest shingles, so they are looked up by
these, and the bags of all pairs found are compared. Linked documents form
classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.text import WordHashes, slices
from reelstar.session import scratch_folder

SHINGLE = 5
BANDS, ROWS = 24, 5
FREQUENCIES = 1 << 20  # counters for how common shingles are, 4 MB at any input size
RANGES = 16
SALTS = 16
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle(words: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's word hashes, and how often each occurs. A
    shorter text is one shingle."""
    size = min(size, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled = rolled * _PRIME + words[i : len(words) - size + 1 + i]
    return np.unique(mix(rolled), return_counts=True)


def bag_minhash(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, slots: int) -> np.ndarray:
    """Signatures (owners x slots) of bags given as rows (shingle, weight, owner).

    Weights are cut into levels, and levels into strips (0, 1], (1, 2], (2, 4],
    (4, 8] and so on. Each strip of each shingle sends a Poisson process of
    points over time, as dense as the strip is wide; a point has a level and a
    slot, and counts for a bag that holds the shingle at that level or above.
    The earliest point in a slot is its entry. Bags share exactly the points of
    their common weight, so entries agree with the probability of the weighted
    Jaccard similarity. All slots of a bag are filled early on, so a bag's
    processes run only until then and most shingles never yield a point.
    """
    strips = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(weights)), strips)
    strip = np.arange(len(row)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.where(strip > 0, 2.0 ** (strip - 1), 1.0)
    below = np.where(strip > 0, width, 0.0)
    seeds = mix(shingles[row] + _PRIME * (strip + 1).astype(np.uint64))
    holder, weight = owner[row], weights[row]

    entry = np.zeros(owners * slots, np.uint64)
    until = slots * (np.log(slots) + 3) / np.maximum(np.bincount(owner, weights, owners), 1)
    todo = np.bincount(owner, minlength=owners) > 0
    while todo.any():
        first = np.full(owners * slots, np.inf)
        live = np.flatnonzero(todo[holder])
        time, state = np.zeros(len(live)), seeds[live]
        while len(live):
            state = mix(state + _PRIME)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width[live]
            early = time <= until[holder[live]]
            live, time, state = live[early], time[early], state[early]
            drawn = mix(state ^ _PRIME)
            level = np.floor((drawn >> np.uint64(32)).astype(np.float64) / 2.0**32 * width[live]) + below[live] + 1
            held = level <= weight[live]
            at = holder[live[held]] * slots + (drawn[held] & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
            np.minimum.at(first, at, time[held])
            won = first[at] == time[held]
            entry[at[won]] = state[held][won]
        empty = np.isinf(first).reshape(owners, slots).any(1)
        todo &= empty
        until[todo] *= 2
    return entry.reshape(owners, slots)


def _bags(part: pa.RecordBatch, known: WordHashes) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """For each text a hash of its lower-cased words, its shingles and their
    counts; without words the hash is null."""
    for text in part.column("_text").to_pylist():
        words = text.lower().encode().split() if text else []
        if words:
            hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            yield xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63, *shingle(hashes)
        else:
            yield None, np.empty(0, np.uint64), np.empty(0, np.int64)


def _sign(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part in slices(batch, "_text"):
                nodes, shingles, counts = zip(*_bags(part, known), strict=True)
                owner = np.repeat(np.arange(len(nodes)), [len(s) for s in shingles])
                signature = bag_minhash(np.concatenate(shingles), np.concatenate(counts), owner, len(nodes), bands * rows)
                keys = np.zeros((len(nodes), bands), np.uint64)
                for i in range(rows):
                    keys = mix(keys + signature[:, i::rows])
                keys += np.arange(bands, dtype=np.uint64)
                offsets = pa.array(np.arange(len(nodes) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))],
                    names=["id", "node", "keys"],
                )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of neighbours with one key. Rows arrive sorted by key and then
    by the key of the next band, so that the most alike stand together.

    A key's rows may go on in the next partition. So each partition's first and
    last row are returned too, as ``a`` with their ``key``.
    """
    last = first = np.empty((0, 2), np.int64)
    for batch in batches:
        rows = np.concatenate([last[-1:], np.stack([batch.column(c).to_numpy() for c in ("key", "node")], 1)])
        same = rows[:-1, 0] == rows[1:, 0]
        ends = np.sort(np.stack([rows[:-1, 1][same], rows[1:, 1][same]], 1), 1)
        yield pa.RecordBatch.from_pydict({"a": ends[:, 0], "b": ends[:, 1], "key": pa.nulls(len(ends), pa.int64())})
        first, last = (first if len(first) else rows[:1]), rows[-1:]
    edges = np.concatenate([first, last])
    yield pa.RecordBatch.from_pydict({"a": edges[:, 1], "b": pa.nulls(len(edges), pa.int64()), "key": edges[:, 0]})


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag as a set: the n-th copy of a shingle is an element of its own."""
    known = WordHashes()
    for batch in batches:
        for part in slices(batch, "_text"):
            nodes, bags = [], []
            for node, shingles, counts in _bags(part, known):
                if node is not None:
                    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    nodes.append(node)
                    elements = mix(np.repeat(shingles, counts) + _PRIME * copy.astype(np.uint64)) >> np.uint64(32)
                    bags.append(np.unique(elements.astype(np.uint32)).view(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(bags, pa.list_(pa.int32()))], names=["node", "bag"])


def components(links: DataFrame, root: str) -> DataFrame:
    """Class of every node in ``links`` (a, b): columns ``node`` and ``top``.

    Every node joins the neighbour that comes first in an order drawn anew each
    round; the joined nodes' links form a smaller graph, until no link is left.
    Rounds grow with the logarithm of the longest chain. Every round is written
    under ``root``.
    """
    spark = links.sparkSession
    steps: list[DataFrame] = []
    links.select("a", "b").distinct().write.parquet(f"{root}/links-0")
    links = spark.read.parquet(f"{root}/links-0")
    while not links.isEmpty():
        n = len(steps)
        ends = links.union(links.select("b", "a"))
        rank = lambda c: F.xxhash64(F.lit(n), c)
        joined = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(rank("b").alias("r"), "b")).alias("m"))
        joined = joined.select("node", F.when(F.col("m.r") < rank("node"), F.col("m.b")).otherwise(F.col("node")).alias("top"))
        joined.write.parquet(f"{root}/joined-{n}")
        step = spark.read.parquet(f"{root}/joined-{n}")
        steps.append(step)
        moved = links.join(step.toDF("a", "ta"), "a").join(step.toDF("b", "tb"), "b")
        moved.where("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct().write.parquet(f"{root}/links-{n + 1}")
        links = spark.read.parquet(f"{root}/links-{n + 1}")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("top"))
    tops = steps[0]
    for step in steps[1:]:
        tops = tops.join(step.toDF("top", "next"), "top", "left").select("node", F.coalesce("next", "top").alias("top"))
    return tops


def _band_neighbours(nodes: DataFrame, bands: int, path: str) -> DataFrame:
    """Distinct pairs (a, b) that stand together in a band; every node that
    shares a band with another is in one of them."""
    spark = nodes.sparkSession
    banded = nodes.select("node", "keys", F.posexplode("keys").alias("band", "key")).select(
        "key", F.get("keys", (F.col("band") + 1) % bands).alias("next"), "node"
    )
    # Ranges over both keys split a band that very many documents share.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = banded.repartitionByRange(parts, "key", "next", "node").sortWithinPartitions("key", "next", "node")
    near.drop("next").mapInArrow(_neighbours, "a long, b long, key long").distinct().write.parquet(f"{path}-found")
    found = spark.read.parquet(f"{path}-found")
    edges = found.where("key IS NOT NULL").select("key", F.col("a").alias("b"))  # two for each partition
    across = edges.join(edges.groupBy("key").agg(F.min("b").alias("a")), "key").where("a <> b")
    found.where("key IS NULL").select("a", "b").union(across.select("a", "b")).distinct().write.parquet(path)
    return spark.read.parquet(path)


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCIES, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("bag").flatten().to_numpy() & (FREQUENCIES - 1), minlength=FREQUENCIES)
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(RANGES), pa.int32()), "counts": [x.tobytes() for x in np.split(counts, RANGES)]})


def _add_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((RANGES, FREQUENCIES // RANGES), np.int64)
    for batch in parts:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[part] += np.frombuffer(counts, np.int64)
    met = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_pydict({"part": pa.array(met, pa.int32()), "counts": pa.array([total[i].tobytes() for i in met], pa.binary())})


def _frequencies(bags: DataFrame) -> np.ndarray:
    """How often elements occur, added up over those that share a counter. It
    only puts elements in an order, so a shared counter costs time, not links."""
    kind = "part int, counts binary"
    added = bags.select("bag").mapInArrow(_count_elements, kind).repartition(RANGES, "part").mapInArrow(_add_counts, kind)
    counts = np.zeros((RANGES, FREQUENCIES // RANGES), np.int64)
    for part, data in added.collect():
        counts[part] = np.frombuffer(data, np.int64)
    return np.minimum(counts.ravel(), 2**31 - 1).astype(np.int32)


def _rarest(frequencies: np.ndarray, similarity: float):
    """The rarest elements of each bag with their places, as many as it takes for
    two similar bags to have one in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("bag").offsets.to_numpy()).astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            elements = batch.column("bag").flatten().to_numpy()
            order = np.lexsort((elements, frequencies[elements & (FREQUENCIES - 1)], owner))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            taken = place <= (sizes - np.ceil(similarity * sizes - 1e-6))[owner]
            owner, columns = owner[taken], batch.select(["node", "top"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(elements[order][taken]), *columns.take(pa.array(owner)).columns, pa.array(place[taken].astype(np.int32)), pa.array(sizes[owner].astype(np.int32))],
                names=["element", "node", "top", "place", "size"],
            )

    return run


def _sharing(similarity: float):
    """Pairs of nodes of different classes that share an element, unless too few
    others come after it in either bag. Rows arrive sorted by element and class."""
    names, least = ["element", "top", "node", "place", "size"], similarity / (1 + similarity)

    def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        element, top, node, place, size = rows.T
        edge = np.append(element[1:] != element[:-1], True)
        ends = np.flatnonzero(edge)
        end = ends[np.searchsorted(ends, np.arange(len(rows)))] + 1
        class_ends = np.flatnonzero(edge | np.append(top[1:] != top[:-1], True))
        other = class_ends[np.searchsorted(class_ends, np.arange(len(rows)))] + 1
        one = np.flatnonzero(other < end)
        other, end = other[one], end[one]
        while len(one):
            fits = np.minimum(size[one] - place[one], size[other] - place[other]) >= least * (size[one] + size[other]) - 1e-6
            ends_of = np.sort(np.stack([node[one[fits]], node[other[fits]]], 1), 1)
            yield pa.RecordBatch.from_pydict({"a": ends_of[:, 0], "b": ends_of[:, 1]})
            more = other + 1 < end
            one, other, end = one[more], other[more] + 1, end[more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names], 1)
            whole = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
            if held and len(rows) and held[0][-1, 0] != rows[-1, 0]:
                yield from pairs(np.concatenate([*held, rows[:whole]]))
                held = []
            elif whole:
                yield from pairs(rows[:whole])
            if whole < len(rows):
                held.append(rows[whole:])
        if held:
            yield from pairs(np.concatenate(held))

    return run


def _element_neighbours(bags: DataFrame, tops: DataFrame, similarity: float, path: str) -> DataFrame:
    """Distinct pairs (a, b) of nodes of different classes, among them all whose
    bags are similar enough."""
    spark = bags.sparkSession
    classed = bags.join(tops, "node", "left").select("node", F.coalesce("top", "node").alias("top"), "bag")
    rare = classed.mapInArrow(_rarest(_frequencies(bags), similarity), "element int, node long, top long, place int, size int")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rare.repartition(parts, "element").sortWithinPartitions("element", "top").mapInArrow(
        _sharing(similarity), "a long, b long"
    ).distinct().write.parquet(path)
    return spark.read.parquet(path)


def _verify(pairs: DataFrame, bags: DataFrame, similarity: float, path: str) -> DataFrame:
    """The pairs whose bags are similar enough."""
    both = pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    both.where(shared >= similarity * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b").write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def _look_up(rows: DataFrame, found: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join that deals the rows of a key, however many, to several tasks."""
    copies = found.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS))).join(copies, [key, "_salt"], "left").drop("_salt")


def find_classes(
    documents: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``id`` and ``class_id`` of every row: the smallest id in its class.

    Words are lower-cased runs between blanks. Texts with the same words are
    copies, however short; a null or wordless text is in no class but its own.
    Rows with a null id are kept, and take the class of their text.
    """
    spark = documents.sparkSession
    root = scratch_folder(spark, "near")
    read = documents.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    kind = documents.schema[id].dataType.simpleString()
    read.mapInArrow(_sign(bands, rows), f"id {kind}, node long, keys array<long>").write.parquet(f"{root}/signed")
    signed = spark.read.parquet(f"{root}/signed")

    # Copies share a node, so that the largest group of them is one row here.
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.first("keys").alias("keys"))
    pairs = _band_neighbours(nodes, bands, f"{root}/pairs-1")
    # Written, so that Spark knows its size before it reads the texts: while it
    # is small it is broadcast, and only the bags it names are shuffled.
    pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().write.parquet(f"{root}/wanted")
    wanted = spark.read.parquet(f"{root}/wanted")
    read.mapInArrow(_contents, "node long, bag array<int>").join(wanted, "node", "left_semi").groupBy("node").agg(
        F.first("bag").alias("bag")
    ).write.parquet(f"{root}/bags")
    bags = spark.read.parquet(f"{root}/bags")
    links = _verify(pairs, bags, similarity, f"{root}/links-1")
    tops = components(links, f"{root}/classes-1")
    others = _element_neighbours(bags, tops, similarity, f"{root}/pairs-2").join(pairs, ["a", "b"], "left_anti")
    more = _verify(others, bags, similarity, f"{root}/links-2")
    tops = components(links.union(more), f"{root}/classes-2")

    # Only texts that have a copy or a link need a look-up of their class.
    first = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    shared = first.join(tops, "node", "left").where("n > 1 OR top IS NOT NULL").select("node", "first", F.coalesce("top", "node").alias("top"))
    shared.write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")
    least = shared.groupBy("top").agg(F.min("first").alias("class_id"))
    classes = _look_up(shared, least, "top", "node").select("node", "class_id")
    return _look_up(signed.select("id", "node"), classes, "node", "id").select(F.col("id").alias(id), F.coalesce("class_id", "id").alias("class_id"))
