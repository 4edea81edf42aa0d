"""Exact Jaccard join of documents on their word shingles, and the groups it links.

Two sets that are similar enough share one of their rarest shingles, so every set is
listed under its rarest ones.  Lists are cut where no set is close enough in size and
position to reach the next one, and what is left meets around a pivot.  There, a set's
overlaps with all others follow from the pivot's by looking up only the shingles in
which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm import words as W
from tallyspark.llm.components import connected_components
from tallyspark.session import cut_lineage

#: Shingles are counted in 2 ** 22 slots, up to 255 a task; the order of rarity needs no
#: exact counts.
SLOT_BITS, SLOT_BLOCK = 22, 16384
#: Shingles of a set in each of so many classes, modulo 256: the profile that tells most
#: unlike sets apart before their shingles are read.
PROFILE = 128
#: Sets that take part in no comparison are dropped early by a filter of 2 ** 25 bits.
FILTER_BITS = 25


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    """(rows, their shingle sets, a 64-bit identity of each set) by chunks."""
    for batch in W.chunks(batches, "text", 1 << 18):
        found = W.shingles(*W.word_hashes(batch.column("text")), words)
        sums = np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in found], np.uint64)
        yield batch, found, W.mix(sums).view(np.int64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _describe(words: int):
    """One row a document, then the task's shingle counts in blocks of slots."""
    def describe(batches):
        counts, schema = np.zeros(1 << SLOT_BITS, np.uint8), None
        for batch, found, ids in _sets(batches, words):
            schema = batch.schema.field("id")
            slots, times = np.unique(_slots(np.concatenate(found)), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + times, 255)
            sizes = np.array([len(s) for s in found], np.int64)
            n = len(ids)
            classes = np.repeat(np.arange(n) * PROFILE, sizes) + (np.concatenate(found) % np.uint64(PROFILE)).astype(np.int64)
            profiles = np.bincount(classes, minlength=n * PROFILE).astype(np.uint8).reshape(n, PROFILE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.nulls(n, pa.int32()),
                 pa.array([p.tobytes() for p in profiles], pa.binary())], names=["id", "size", "set", "block", "counts"])
        if schema is not None:
            blocks = counts.reshape(-1, SLOT_BLOCK)
            n = len(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, schema.type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                 pa.array(np.arange(n, dtype=np.int32)), pa.array([b.tobytes() for b in blocks], pa.binary())],
                names=["id", "size", "set", "block", "counts"])
    return describe


def _add_counts(block: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.uint8).astype(np.int64) for c in block.column("counts"))
    rarity = np.log2(np.maximum(total, 1)).astype(np.uint8)
    return pa.table({"block": block.column("block")[:1], "rarity": pa.array([rarity.tobytes()], pa.binary())})


def _list_prefixes(words: int, percent: int, rarity):
    """Entries (shingle, size, set, reach): the set may be similar to one that shares this
    shingle as its rarest only if that has at most ``reach`` shingles."""
    def entries(batches):
        seen: set[int] = set()
        for _, found, ids in _sets(batches, words):
            rows = []
            for hashes, own in zip(found, ids.tolist()):
                if len(hashes) and own not in seen:
                    seen.add(own)
                    n = len(hashes)
                    keep = n - -(-percent * n // 100) + 1
                    rarest = hashes[np.argsort(rarity.value[_slots(hashes)], kind="stable")[:keep]]
                    reach = (100 + percent) * (n - np.arange(keep)) // percent - n
                    rows.append((rarest, np.full(keep, n), np.full(keep, own), reach))
            if rows:
                shingle, size, own, reach = (np.concatenate(c) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(size, pa.int32()), pa.array(own),
                     pa.array(reach, pa.int32())], names=["shingle", "size", "set", "reach"])
    return entries


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted lists into runs that no similar pair can cross: (pivot, set, size).

    Entries come by shingle and size.  One that reaches no set as large as the next ends
    a block, and the pairs across it are skipped; so are sets that no other in the block
    can match.  Only the open run's pivot and furthest reach are kept between batches.
    """
    carry = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        shingle, size, own, reach = (
            np.concatenate([c, batch.column(n).to_numpy().astype(np.int64)])
            for c, n in zip(carry, ("shingle", "size", "set", "reach")))
        if not len(shingle):
            continue
        at = np.arange(len(shingle))
        new = np.r_[True, shingle[1:] != shingle[:-1]]
        number = np.cumsum(new)
        furthest = np.maximum.accumulate((number << 32) + reach) - (number << 32)
        cut = new.copy()
        cut[1:] |= furthest[:-1] < size[1:]
        run = np.cumsum(cut)
        first = np.flatnonzero(cut)[run - 1]
        # A pair needs each set within the other's reach: look at the smaller sets first.
        within = np.searchsorted((run << 32) + size, (run << 32) + reach, side="right")
        smaller = np.minimum(within, at)
        met = (smaller > first) & (furthest[smaller - 1] >= size)
        counted = np.r_[0, np.cumsum(met)]
        larger = counted[np.maximum(within, at + 1)] > counted[at + 1]
        kept = met | larger | ((run == run[-1]) & (reach >= size[-1]))
        kept[0] |= len(carry[0]) > 0  # the pivot so far
        leads = np.flatnonzero(kept)
        place = np.minimum(np.searchsorted(leads, first), max(len(leads) - 1, 0))
        pivot = np.where(run[leads[place]] == run, leads[place], first) if len(leads) else first
        carry = [np.array([x[pivot[-1]]]) for x in (shingle, size, own)] + [furthest[-1:]]
        kept &= own != own[pivot]
        pairs = np.unique(np.stack([own[pivot][kept], size[pivot][kept], own[kept], size[kept]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], names=["pivot", "pivot_size", "set", "size"])


def _close(profile: np.ndarray, size: int, profiles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one, by their profiles.

    Profiles differ by no more than the sets do, so no similar one is missed.
    """
    apart = profiles - profile
    apart = np.minimum(apart, -apart).sum(1, dtype=np.int64)  # both modulo 256
    both = sizes + size
    return apart <= both - 2 * -(-percent * both // (100 + percent))


def _profiles(part: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("profile").to_pylist()), np.uint8).reshape(-1, PROFILE)


def _alike(percent: int):
    def alike(part: pa.Table) -> pa.Table:
        """Keep the rows of a pivot whose profile allows a link with another row's."""
        part = part.sort_by("pivot")
        pivots, sizes = part.column("pivot").to_numpy(), part.column("size").to_numpy()
        profiles = _profiles(part)
        kept = np.zeros(len(pivots), bool)
        cuts = [0, *(np.flatnonzero(np.diff(pivots)) + 1).tolist(), len(pivots)]
        for a, b in zip(cuts, cuts[1:]):
            for k in range(a, b - 1):
                close = _close(profiles[k], sizes[k], profiles[k + 1:b], sizes[k + 1:b], percent)
                kept[k] |= close.any()
                kept[k + 1:b] |= close
        return part.select(["pivot", "set", "size"]).filter(pa.array(kept))
    return alike


def _alike_guests(percent: int):
    def alike(part: pa.Table) -> pa.Table:
        """Keep the guests and residents of one block whose profiles allow a link."""
        sizes, profiles = part.column("size").to_numpy(), _profiles(part)
        guest = part.column("guest").to_numpy() == 1
        residents = np.flatnonzero(~guest)
        kept = np.zeros(len(sizes), bool)
        for k in np.flatnonzero(guest):
            close = _close(profiles[k], sizes[k], profiles[residents], sizes[residents], percent)
            kept[k] = close.any()
            kept[residents[close]] = True
        return part.drop_columns(["size", "profile"]).filter(pa.array(kept))
    return alike


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of all ranges [start, end)."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def link_sets(sets: list[np.ndarray], probes: range, percent: int) -> list[tuple[int, int]]:
    """Links that connect every probe with all sets similar to it, without those between
    sets that are already connected.  The first set is the pivot."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number = np.unique(shingles, return_inverse=True)
    order = np.argsort(number, kind="stable")
    listed = owner[order]
    starts = np.searchsorted(number[order], np.arange(number.max() + 2))
    numbers = np.split(number, np.cumsum(sizes)[:-1])

    def overlaps(of: np.ndarray) -> np.ndarray:
        return np.bincount(listed[_ranges(starts[of], starts[of + 1])], minlength=len(sets))

    of_pivot = overlaps(numbers[0])
    group = np.arange(len(sets))
    links = []
    for k in probes:
        own = numbers[k]
        if 2 * of_pivot[k] > sizes[0]:  # fewer shingles differ than there are
            answer = (of_pivot - overlaps(np.setdiff1d(numbers[0], own, assume_unique=True))
                      + overlaps(np.setdiff1d(own, numbers[0], assume_unique=True)))
        else:
            answer = overlaps(own)
        similar = 100 * answer >= percent * (sizes + sizes[k] - answer)
        for other in np.unique(group[similar & (group != group[k])]):
            links.append((k, int(np.flatnonzero(similar & (group == other))[0])))
            group[group == other] = group[k]
    return links


def _link(percent: int):
    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by([("pivot", "ascending"), ("block", "ascending"), ("guest", "ascending"), ("order", "ascending")])
        key = np.stack([part.column(c).to_numpy() for c in ("pivot", "block")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
        ids, guests = part.column("set").to_numpy(), part.column("guest").to_numpy()
        shingles = part.column("shingles")
        found = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            sets = [np.frombuffer(shingles[k].as_buffer(), np.uint64) for k in range(a, b)]
            residents = b - a - int(guests[a:b].sum())
            probes = range(residents, b - a) if residents < b - a else range(b - a)
            found += [(ids[a + i], ids[a + j]) for i, j in link_sets(sets, probes, percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})
    return link


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   percent: int = 85, group_shingles: int = 1_000_000) -> DataFrame:
    """Group documents by links: (id, n_shingles, component_id).

    Two documents link if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths.  A shorter text has its whole word sequence as
    its only shingle; one without words, or a null text, has none and links with
    nothing.  ``component_id`` is the smallest id that links lead to, its own included.
    Equal sets are compared once, and repeated rows get equal results.

    One call compares sets with about ``group_shingles`` shingles together, where each
    set counts 256 more; larger groups are split into blocks.  Sets that their pivot is
    not similar to visit every block, in crowds no larger than a block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = cut_lineage(texts.mapInArrow(
        _describe(words), f"id {kind}, size bigint, set bigint, block int, counts binary"))
    sizes = described.filter("block is null").select("id", "size", "set")
    rarity = np.zeros(1 << SLOT_BITS, np.uint8)
    for row in (described.filter("block is not null").groupBy("block")
                .applyInArrow(_add_counts, "block int, rarity binary").collect()):  # 4 MB in all
        rarity[row[0] * SLOT_BLOCK:(row[0] + 1) * SLOT_BLOCK] = np.frombuffer(row[1], np.uint8)
    rarity = spark.sparkContext.broadcast(rarity)

    lists = texts.mapInArrow(_list_prefixes(words, percent, rarity), "shingle bigint, size int, set bigint, reach int")
    pairs = cut_lineage(lists.repartition("shingle").sortWithinPartitions("shingle", "size", "set").mapInArrow(
        _gather, "pivot bigint, pivot_size bigint, set bigint, size bigint").distinct())

    # Each pivot is a row of its own group.
    rows = pairs.select("pivot", "set", "size").union(pairs.select("pivot", "pivot", "pivot_size").distinct())
    weight = F.sum(F.col("size") + 256)
    large = rows.groupBy("pivot").agg(weight.alias("weight")).filter(F.col("weight") > group_shingles)
    parts = (rows.agg(weight).first()[0] or 0) // group_shingles + 1
    profiles = described.filter("set is not null").groupBy("set").agg(F.first("counts").alias("profile"))
    small = (rows.join(large, "pivot", "left_anti").join(profiles, "set")
             .withColumn("part", F.pmod(F.xxhash64("pivot"), F.lit(parts))).groupBy("part")
             .applyInArrow(_alike(percent), "pivot bigint, set bigint, size bigint"))
    rows = cut_lineage(small.union(rows.join(large, "pivot", "left_semi").select("pivot", "set", "size")))

    groups = rows.groupBy("pivot").agg(F.ceil(weight / group_shingles).alias("blocks"))
    firsts = sizes.filter("set is not null").groupBy("set").agg(F.min("id").alias("first"))
    wanted = rows.select("set").distinct().join(firsts, "set")
    compared = _wanted_sets(texts, wanted, words, kind)

    members = rows.join(groups, "pivot").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    leads = members.filter("set = pivot").select("pivot", "set", every_block, F.lit(0))
    placed = (members.filter("set != pivot").select("pivot", "set", "block", F.lit(1).alias("order"))
              .union(leads).withColumn("guest", F.lit(0)))

    def compare(placed: DataFrame, *together: str) -> DataFrame:
        return placed.join(compared, "set").groupBy(*together).applyInArrow(_link(percent), "a bigint, b bigint")

    part = F.pmod(F.xxhash64("pivot", "block"), F.lit(parts))
    links = cut_lineage(compare(placed.withColumn("part", part), "part"))
    roots = connected_components(links)
    if groups.filter("blocks > 1").head(1):
        # A set not linked with a pivot that has several blocks also visits the others.
        known = roots.select(F.col("node").alias("set"), "root")
        strangers = (members.filter("blocks > 1 and set != pivot").join(known, "set", "left")
                     .join(known.withColumnsRenamed({"set": "pivot", "root": "pivot_root"}), "pivot", "left")
                     .filter("root is null or pivot_root is null or root != pivot_root"))
        crowds = strangers.groupBy("pivot").agg(F.ceil(weight / group_shingles).alias("crowds"))
        visits = (strangers.join(crowds, "pivot").withColumn("crowd", F.pmod(F.xxhash64("set", F.lit(1)), F.col("crowds")))
                  .withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("visited != block")
                  .select("pivot", "set", F.col("visited").alias("block"), F.lit(1).alias("order"), F.lit(1).alias("guest"), "crowd"))
        hosts = placed.join(visits.select("pivot", "block", "crowd").distinct(), ["pivot", "block"])
        # Profiles are small, and spare most unlike sets the way with all their shingles.
        sized = profiles.join(sizes.select("set", "size").dropDuplicates(["set"]), "set")
        meetings = (hosts.select(visits.columns).union(visits).join(sized, "set").groupBy("pivot", "block", "crowd")
                    .applyInArrow(_alike_guests(percent), "set bigint, pivot bigint, block bigint, order int, guest int, crowd bigint"))
        links = links.union(compare(meetings, "pivot", "block", "crowd"))
        roots = connected_components(links)

    components = firsts.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = components.groupBy("root").agg(F.min("first").alias("component"))
    of_set = components.join(smallest, "root").select("set", "component")
    return (sizes.join(of_set, "set", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _wanted_sets(texts: DataFrame, wanted: DataFrame, words: int, kind: str) -> DataFrame:
    """(set, shingles) of the sets in ``wanted``, each from its first document."""
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    slot = F.shiftrightunsigned("set", 64 - FILTER_BITS)
    filled = (wanted.groupBy(F.shiftright(slot, 6).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(set, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
              .toArrow())  # 4 MB at most
    bits[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def emit(batches):
        for batch, found, ids in _sets(batches, words):
            slots = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            kept = np.flatnonzero((shared.value[slots >> np.uint64(6)].view(np.uint64) >> (slots & np.uint64(63))) & np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept)), pa.array(ids[kept]),
                 pa.array([found[k].tobytes() for k in kept], pa.binary())], names=["first", "set", "shingles"])

    sets = texts.mapInArrow(emit, f"first {kind}, set bigint, shingles binary")
    # One key for the join, the removal of repeated rows and what follows: one shuffle.
    return (sets.join(wanted.withColumnRenamed("first", "owner"), "set").filter("first = owner")
            .select("set", "shingles").dropDuplicates(["set"]))


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
