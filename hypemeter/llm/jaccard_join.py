"""Exact similarity join of documents on their word shingles, in the metric space of sets.

The number of shingles that only one of two sets holds is a metric, and two
sets are linked when it is small for their sizes.  Unrelated texts are all
equally far apart, so the space is cut in two steps:

1. Each set is projected to many blocks of the shingle space.  Linked sets
   differ in fewer shingles than there are blocks, so they are equal in some
   of them: a block's contents name a region, and any two linked sets share one.
2. Inside a region of few sets, all pairs are compared by sketches:
   the parities of the shingles in a few hundred cells.  A shingle that only one
   of two sets holds changes one parity, so sketches are never farther apart than
   their sets, and only pairs with near sketches are measured in full.
3. Inside a larger region, one document is the pivot that all others are measured
   against.  Those near it are linked through it.  The triangle inequality,
   sharpened by which shingles differ from the pivot, bounds all other
   distances: two sets can be linked only if they differ from the pivot in the
   same way.  The shingles they may have in common there name the regions of
   the next round, until no region is left.

Equal sets count as one throughout, and the result is the connected groups,
so a group of thousands of copies costs a comparison each, not all pairs.
Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.llm.words import lists_of, ragged_take, slices, split_words, starts
from hypemeter.operators.components import connected_components
from hypemeter.plans.joins import bounded_broadcast
from hypemeter.plans.scratch import stored

# Text hashed at a time; its shingles take about twenty times as much memory.
SET_BYTES = 4 << 20
# Regions of so few sets are compared pair by pair, by sketches first; larger ones only with their pivot.
FEW_SETS = 200
# More pairs than these are not broadcast: the driver would hold them all.
BROADCAST_PAIRS = 100_000
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes of all texts, ascending within each; number per text)."""
    words = split_words(texts)
    hashed = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)
    value = hashed.astype(np.uint64)[words.codes]
    made = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    first = np.repeat(starts(words.counts)[:-1] - starts(made)[:-1], made) + np.arange(made.sum())
    left = np.repeat(np.minimum(words.counts, size), made)
    out = left.astype(np.uint64)
    for k in range(size):
        inside = left > k
        out[inside] = _mix(out[inside] * MIX[0] + value[first[inside] + k])
    ends = starts(made)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        out[a:b].sort()
    row = np.repeat(np.arange(len(made)), made)
    new = np.ones(len(out), dtype=bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.bincount(row[new], minlength=len(made))


def _set_ids(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(counts), dtype=np.uint64)
    full = counts > 0
    if full.any():
        total[full] = np.add.reduceat(_mix(shingles), starts(counts)[:-1][full])
    return _mix(total + counts.astype(np.uint64)).view(np.int64)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in slices(batches, "text", SET_BYTES):
                shingles, counts = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(_set_ids(shingles, counts))],
                    names=["doc_id", "n_shingles", "set_id"],
                )

    return describe, "doc_id long, n_shingles long, set_id long"


def _most_apart(n, percent: int):
    """In how many shingles a set of ``n`` and a set linked with it can differ."""
    return (n + 100 * n // percent) * (100 - percent) // (100 + percent)


def _level_starts(percent: int) -> np.ndarray:
    """Set sizes at which levels start; linked sets lie in one level or two neighbouring ones."""
    made = [1]
    while made[-1] < 1 << 40:
        made.append(max(2 * made[-1], -(-100 * made[-1] // percent)))
    return np.array(made)


def _project(shingles: np.ndarray, counts: np.ndarray, level: np.ndarray, blocks: np.ndarray, kept: np.ndarray):
    """(region, row) of the ``kept`` fullest of the ``blocks`` that each set is cut into.

    Sets that differ in fewer shingles than either keeps blocks share a region:
    all rank equal blocks alike, and too few differ to fill either's choice.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    block = ((shingles >> np.uint64(32)) * blocks.astype(np.uint64)[row]) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (row[1:] != row[:-1])])
    load = np.minimum(np.diff(np.r_[first, len(shingles)]), 255)
    row, block = row[first], block[first]
    region = _mix(np.add.reduceat(_mix(shingles), first) + level.astype(np.uint64)[row])
    rank = (row << 40 | (255 - load) << 32).astype(np.uint64) | region >> np.uint64(32)
    order = np.argsort(rank, kind="stable")
    filled = np.bincount(row, minlength=len(counts))
    place = np.arange(len(row)) - np.repeat(starts(filled)[:-1], filled)
    chosen = order[place < kept[row]]
    regions, rows = [region[chosen]], [row[chosen]]
    for i in np.flatnonzero(filled < kept).tolist():
        # empty blocks are equal too; they come last, by number
        empty = np.setdiff1d(np.arange(blocks[i]), block[row == i].astype(np.int64))[: kept[i] - filled[i]]
        regions.append(_mix(_mix(empty.astype(np.uint64) + np.uint64(1)) + np.uint64(level[i])))
        rows.append(np.full(len(empty), i))
    return np.concatenate(regions), np.concatenate(rows)


def _place(size: int, percent: int):
    level_starts = _level_starts(percent)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The regions of each set, in its own level and in the next if a linked set may lie there."""
        with np.errstate(over="ignore"):
            for part in slices(batches, "text", SET_BYTES):
                shingles, counts = shingle_sets(part.column("text"), size)
                ids = _set_ids(shingles, counts)
                _, own = np.unique(ids, return_index=True)
                own = own[counts[own] > 0]
                level = np.searchsorted(level_starts, counts[own], side="right")
                above = 100 * counts[own] >= percent * level_starts[level]
                for sets, at in ((own, level), (own[above], level[above] + 1)):
                    if not len(sets):
                        continue
                    kept = _most_apart(counts[sets], percent) + 1
                    blocks = (_most_apart(level_starts[at] - 1, percent) + 1) * 5 // 4 + 4
                    taken = ragged_take(shingles, starts(counts), sets)
                    region, row = _project(taken, counts[sets], at, blocks, kept)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(region.view(np.int64)), pa.array(ids[sets][row])], names=["region", "set_id"]
                    )

    return place, "region long, set_id long"


def _sketches(shingles: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """For each set, how many shingles fall into each of 64 * 2**k cells, odd (1) or even (0), as bits.

    There are at least twice as many cells as shingles.  The upper half of a
    sketch, combined with the lower by exclusive or, is the sketch with half the cells.
    """
    longs = 1 << np.ceil(np.log2(np.maximum(counts / 32, 1))).astype(np.int64)
    ends = starts(longs)
    cell = _mix(shingles) & np.repeat(64 * longs - 1, counts).astype(np.uint64)
    bits = np.zeros(ends[-1], dtype=np.uint64)
    place = np.repeat(ends[:-1], counts) + (cell >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (cell & np.uint64(63)))
    return lists_of(pa.array(bits.view(np.int64)), longs)


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in slices(batches, "text", SET_BYTES):
                shingles, counts = shingle_sets(part.column("text"), size)
                # another row may carry the same doc_id with another text
                meant = _set_ids(shingles, counts) == part.column("set_id").to_numpy()
                made = lists_of(pa.array(shingles.view(np.int64)), counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), made, pa.array(counts), _sketches(shingles, counts)],
                    names=["set_id", "shingles", "size", "sketch"],
                ).filter(pa.array(meant))

    return sets, "set_id long, shingles array<long>, size long, sketch array<long>"


def _pair_up(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of both sets, marked _a and _b.

    That of ``b`` is sent to that of ``a``, which moves once for all its pairs.
    """
    columns = [c for c in sets.columns if c != "set_id"]
    near = sets.withColumnsRenamed({"set_id": "b"} | {c: f"{c}_b" for c in columns})
    leading = sets.withColumnsRenamed({"set_id": "a"} | {c: f"{c}_a" for c in columns})
    # few pairs are sent to the sets, so that only the sets they name are moved
    return near.join(bounded_broadcast(pairs, BROADCAST_PAIRS), "b").join(
        leading.join(bounded_broadcast(pairs.select("a").distinct(), BROADCAST_PAIRS), "a"), "a"
    )


def _halved(sketch: Column) -> Column:
    """The sketch of the same set with half as many cells."""
    half = (F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, onward) without those that sizes or sketches show not to be linked.

    Pairs marked ``onward`` stay.
    """
    both = _pair_up(pairs.where("NOT onward"), sets.select("set_id", "size", "sketch")).where(
        100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    )
    # sets of so similar sizes have sketches of equal length, or one has twice the other's
    a, b = F.col("sketch_a"), F.col("sketch_b")
    a, b = F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = both.where((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
    return near.select("a", "b", "onward").unionByName(pairs.where("onward"))


def _measure(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Set pairs (a, b, onward) with ``linked`` and, for those marked ``onward``, the shingles
    that only one of both holds."""
    both = F.col("size_a") + F.col("size_b")
    apart = both - 2 * F.size(F.array_intersect("shingles_a", "shingles_b"))
    differing = F.concat(F.array_except("shingles_a", "shingles_b"), F.array_except("shingles_b", "shingles_a"))
    return _pair_up(pairs, sets).select(
        "a", "b", "onward", "size_a", "size_b",
        ((100 + percent) * apart <= (100 - percent) * both).alias("linked"),
        F.when(F.col("onward"), differing).alias("differing"),
    )


def _shared(placed: DataFrame) -> DataFrame:
    """(region, set_id, company) of ``placed`` (region, set_id, side) where new links are possible.

    A region needs two sets, from both sides if it has sides.  Regions with the
    same sets become one; ``company`` adds up the sets met in all of them.
    """
    ordered, whole = Window.partitionBy("region").orderBy("set_id"), Window.partitionBy("region")
    once = placed.withColumn("before", F.lag("set_id").over(ordered)).where("before IS NULL OR before != set_id")
    return (
        once.select(
            "set_id",
            F.bit_xor(F.xxhash64("set_id")).over(whole).alias("region"),
            F.count(F.lit(1)).over(whole).alias("company"),
            F.coalesce(F.min("side").over(whole) < F.max("side").over(whole), F.lit(True)).alias("mixed"),
        )
        .where("company > 1 AND mixed")
        .groupBy("region", "set_id")
        .agg(F.sum("company").alias("company"))
    )


def _unconnected(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of the regions that still hold sets of different groups."""
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    known = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "region", F.coalesce("component", "set_id").alias("component")
    )
    ends = known.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low < high").select("region"), "region", "left_semi")


def _pairs(members: DataFrame, few: int) -> DataFrame:
    """(a, b, onward): all pairs of regions of ``few`` sets; in others the pivot ``a`` and each other set.

    The most central set leads, the one that met most others at first.  The
    closer a pivot is to the middle of its region, the less the others have in
    common beyond it.
    """
    first = F.struct((-F.col("central")).alias("central"), "set_id")
    ranked = members.select("region", first.alias("b"))
    regions = ranked.groupBy("region").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("size"))
    small = ranked.join(regions.where(F.col("size") <= few).select("region"), "region")
    every = small.join(small.withColumnRenamed("b", "a"), "region").select("a", "b", F.lit(False).alias("onward"))
    led = ranked.join(regions.where(F.col("size") > few), "region").select("a", "b", F.lit(True).alias("onward"))
    return (
        every.unionByName(led)
        .where("a < b")
        .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .agg(F.max("onward").alias("onward"))
    )


def _beyond_pivots(measured: DataFrame, percent: int) -> DataFrame:
    """(region, set_id, side) for sets that may be linked without being linked through their pivot.

    Let x and y be the shingles in which two sets differ from the pivot.  The
    sets differ in len(x) + len(y) - 2 * common ones, so linked sets have a
    least number of them in common, and share one of the first few of each
    when all are ordered alike, rarest first.  At least one of both is not
    linked with the pivot.  Pairs with one linked set have regions with two sides.
    """
    far = measured.where("onward AND NOT linked").select("a").distinct()
    n, size = F.size("differing"), F.col("size_b")
    most = F.floor((size + F.floor(100 * size / percent)) * (100 - percent) / (100 + percent))
    nearer = F.floor((100 - percent) * (F.col("size_a") - size) / (100 + percent))
    # the least in common with a set not linked with the pivot, and with one that is
    with_far, with_near = F.ceil((n + 1 + nearer) / 2), F.greatest(F.lit(1), n - most)
    ways = measured.where("onward").join(far, "a", "left_semi").select(
        "a", "b", "linked", n.alias("n"),
        (n - with_far + 1).cast("int").alias("to_far"),
        (n - with_near + 1).cast("int").alias("to_near"),
        F.explode("differing").alias("way"),
    )
    ways = ways.withColumn("way", F.xxhash64("a", "way"))
    common = ways.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("way"))).where("times > 1")
    of_set = Window.partitionBy("a", "b")
    place = F.col("n") - F.count(F.lit(1)).over(of_set) + F.row_number().over(of_set.orderBy("times", "way"))
    placed = common.withColumn("place", place)
    sides = placed.where(F.when(F.col("linked"), F.col("place") <= F.col("to_far")).otherwise(F.col("place") <= F.col("to_near")))
    return (
        placed.where("NOT linked AND place <= to_far")
        .select(F.col("way").alias("region"), F.col("b").alias("set_id"), F.lit(None).cast("boolean").alias("side"))
        .unionByName(sides.select(F.xxhash64("way").alias("region"), F.col("b").alias("set_id"), F.col("linked").alias("side")))
    )


def _largest_whole(members: DataFrame, most: int) -> int:
    """The size up to which regions are compared pair by pair: any size, once all pairs of all
    regions are at most ``most``."""
    n = F.col("count")
    pairs, largest = members.groupBy("region").count().agg(F.sum(n * (n - 1) / 2), F.max(n)).first()
    return largest if largest and pairs <= most else FEW_SETS


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all links inside the regions."""
    central = stored(members.groupBy("set_id").agg(F.sum("company").alias("central")), "central-sets")
    found, most = None, central.count()
    while True:
        few = _largest_whole(members, most)
        pairs = stored(_pairs(members.join(central, "set_id"), few), "region-pairs")
        pairs = stored(_near(pairs, sets, percent), "near-pairs")
        measured = stored(_measure(pairs, sets, percent), "set-distances")
        links = measured.where("linked").select("a", "b")
        found = links if found is None else found.unionByName(links)
        members = stored(_shared(_beyond_pivots(measured, percent)), "region-members")
        if not members.isEmpty():
            members = stored(_unconnected(members, found), "region-members")
        if members.isEmpty():
            return found


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``shingle_words``-word
    shingles share at least ``percent`` percent of their union; words are
    split at white space, A-Z in lower case.  A text with fewer words is one
    shingle.  ``component_id`` is the least doc_id reachable over links.
    Documents without words are linked with nothing, not even each other.
    Repeated rows are kept; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    own = stored(docs.mapInArrow(*_describe(shingle_words)), "document-sets")
    placed = docs.mapInArrow(*_place(shingle_words, percent)).withColumn("side", F.lit(None).cast("boolean"))
    members = stored(_shared(placed), "region-members")
    # one document stands for each set that shares a region
    stands = stored(
        own.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id", "doc_id")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "times")).alias("first"))
        .select("set_id", "first.*"),
        "set-documents",
    )

    def sets_of(chosen: DataFrame) -> DataFrame:
        texts = docs.join(bounded_broadcast(chosen), "doc_id").select("set_id", "text")
        return texts.mapInArrow(*_sets(shingle_words))

    # only sets of repeated rows can come up twice; the others need no shuffle
    repeated = sets_of(stands.where("times > 1")).dropDuplicates(["set_id"])
    sets = stored(sets_of(stands.where("times = 1")).unionByName(repeated), "shingle-sets")
    links = _links(members, sets, percent)
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    grouped = stored(
        own.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
        ),
        "grouped-documents",
    )
    least = (
        grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    linked = grouped.where("n_shingles > 0").join(least, "component")
    alone = grouped.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = "doc_id", "n_shingles", "component_id"
    return linked.select(*columns).unionByName(alone.select(*columns))
