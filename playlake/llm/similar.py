"""Documents that share at least four fifths of their word shingles, as exact groups.

The documents and their shingles form a sparse incidence matrix, whose product with its own
transpose holds the number of shingles that each pair of documents shares. Only the part of the
product that can hold a link is computed:

* Equal sets are one row of the matrix.
* In one common order of all shingles, rare ones first, two linked sets share a shingle near the
  start of both: so early that all they must share still fits behind it. Only those entries are
  multiplied.
* Counts are added up per pair, and a pair goes when its count plus all that may follow stays
  below the overlap that the two sizes need.
* Large blocks of near copies are joined to their most central set first, and products within a
  group that is known to be connected are left out, since they can't change the groups.
* What is left of crowded columns is multiplied block by block, each pair of blocks in one task,
  which bounds a pair's overlap by short sketches of both sets and lets only possible links out.

The sets of the pairs that remain are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.graph import components
from playlake.llm.idfilter import IdFilter
from playlake.llm.shingles import shingle_sets
from playlake.session import scratch_root, shuffles_removed

#: So many of the most frequent shingles are put last in the common order (8 bytes each). The
#: order decides how much is multiplied, never which pairs are found.
FREQUENT_SHINGLES = 1 << 17
#: Shingles are counted in blocks of so many; one that a block holds once isn't frequent.
COUNT_BLOCK = 1 << 21
#: Columns of the incidence matrix with more sets than this get a leading set first.
LEADER_ROWS = 24
#: Columns with more sets than this are multiplied in blocks of at most about so many sets.
BLOCKED_ROWS, BLOCK_ROWS = 200, 4096
#: Full sets travel in Arrow batches of about so many bytes.
SET_BATCH_BYTES = 1 << 22


def _local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(held), return_counts=True)
        shingle, n = shingle[n > 1], n[n > 1]
        return pa.record_batch({"shingle": shingle.view(np.int64), "n": n.astype(np.int64)})

    for batch in batches:
        for shingles in shingle_sets(batch.column(0).to_pylist()):
            held.append(shingles)
            size += len(shingles)
            if size >= COUNT_BLOCK:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def frequent_shingles(docs: DataFrame, limit: int = FREQUENT_SHINGLES) -> np.ndarray:
    """Hashes of the ``limit`` shingles found most often, rarest first."""
    counts = docs.select("text").mapInArrow(_local_counts, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(limit)
    return top.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


class _Prefixes:
    """Each text's set: fingerprint, size, and the first shingles in the common order."""

    schema = "set_id long, n_shingles long, prefix array<long>"

    def __init__(self, frequent, percent: int):
        self.frequent, self.percent = frequent, percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = self.frequent.value
        by_hash = np.argsort(last)
        ordered = last[by_hash]
        for batch in batches:
            ids, sizes, prefixes = [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                n = len(shingles)
                sizes.append(n)
                ids.append(_fingerprint(shingles) if n else None)
                keep = n - -(-self.percent * n // 100) + 1 if n else 0
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
                    common = ordered[at] == shingles
                    rare = shingles[~common]
                    if len(rare) < keep:
                        shingles = np.concatenate([rare, last[np.sort(by_hash[at[common]])]])
                    else:
                        shingles = rare
                prefixes.append(shingles[:keep].view(np.int64))
            out = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            values = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
            out |= {
                "set_id": pa.array(ids, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "prefix": pa.ListArray.from_arrays(offsets, values),
            }
            yield pa.record_batch(out)


def _fingerprint(shingles: np.ndarray) -> int:
    """Signed 64-bit hash of a set, from all its members and its size."""
    x = shingles ^ (shingles >> np.uint64(29))
    total = np.sum(x * np.uint64(0xD6E8FEB86659FD93), dtype=np.uint64)
    mixed = int(total) ^ (int(np.bitwise_xor.reduce(x)) * 0x9E3779B97F4A7C15 % (1 << 64)) ^ len(shingles)
    return mixed - (1 << 64) if mixed >= 1 << 63 else mixed


class _FullSets:
    """Sets of the texts whose ids may be wanted, in batches of a few megabytes."""

    schema = "set_id long, shingles binary"
    content = staticmethod(np.ndarray.tobytes)

    def __init__(self, wanted: IdFilter):
        self.wanted = wanted

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").filter(self.wanted.may_hold(batch.column("doc_id")))
            ids, sets, size = [], [], 0
            for shingles in shingle_sets(texts.to_pylist()):
                if size > SET_BATCH_BYTES:
                    yield self._batch(ids, sets)
                    ids, sets, size = [], [], 0
                if len(shingles):
                    ids.append(_fingerprint(shingles))
                    sets.append(self.content(shingles))
                    size += len(sets[-1])
            yield self._batch(ids, sets)

    @staticmethod
    def _batch(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"set_id": pa.array(ids, pa.int64()), "shingles": pa.array(sets, pa.binary())})


def sketch(shingles: np.ndarray) -> bytes:
    """For each of some 4 to 8 bits a shingle, whether an odd number of the shingles falls on it.

    The bits in which two sketches differ are at most as many as the shingles that only one of the
    sets has. A sketch's halves, one laid over the other, are the sketch of half the size.
    """
    bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


class _Sketches(_FullSets):
    schema = "set_id long, sketch binary"
    content = staticmethod(sketch)

    @staticmethod
    def _batch(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"set_id": pa.array(ids, pa.int64()), "sketch": pa.array(sets, pa.binary())})


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    while sketches.shape[1] > words:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _block_product(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the pairs (u, v) of a block's ``rare`` sets with its others that may link, by their sketches."""

    def product(rows: pa.Table) -> pa.Table:
        rare = rows.column("rare").to_numpy()
        ids, n, at, group = (rows.column(name).to_numpy() for name in ("set_id", "n", "at", "component"))
        sketches = rows.column("sketch").combine_chunks()
        sizes = pc.binary_length(sketches).to_numpy()
        found = []
        by_size = {}
        for size in np.unique(sizes[~rare]).tolist():
            lines = np.flatnonzero(~rare & (sizes == size))
            kept = b"".join(sketches.take(pa.array(lines)).to_pylist())
            by_size[size] = lines, np.frombuffer(kept, np.uint64).reshape(len(lines), -1)
        for line in np.flatnonzero(rare).tolist():
            own = np.frombuffer(sketches[line].as_buffer(), np.uint64)[None]
            for size, (lines, others) in by_size.items():
                total = n[line] + n[lines].astype(np.int64)
                least = -(-percent * total // (100 + percent))
                maybe = (at[line] <= n[line] - least) & (at[lines] <= n[lines] - least) & (group[lines] != group[line])
                if maybe.any():
                    words = min(size, 8 * own.shape[1]) // 8
                    differ = np.bitwise_count(_folded(others[maybe], words) ^ _folded(own, words)).sum(axis=1, dtype=np.int64)
                    found.append((line, lines[maybe][total[maybe] - differ >= 2 * least[maybe]]))
        u = np.repeat(ids[[line for line, _ in found]], [len(lines) for _, lines in found]) if found else ids[:0]
        v = ids[np.concatenate([lines for _, lines in found])] if found else ids[:0]
        return pa.table({"u": np.minimum(u, v), "v": np.maximum(u, v)})

    return product


def _blocked_product(entries: DataFrame, docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of different components in the crowded columns ``entries`` that may link.

    A column's largest component isn't multiplied with itself, so it takes part once for each
    block of the other sets.
    """
    groups = entries.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
    largest = F.max_by("component", F.struct("sets", "component")).alias("largest")
    columns = groups.groupBy("shingle").agg(largest, F.sum("sets").alias("all"), (F.sum("sets") - F.max("sets")).alias("others"))
    columns = columns.where("others > 0").select(
        "shingle", "largest", *(F.ceil(F.col(name) / BLOCK_ROWS).cast("int").alias(f"{name}_blocks") for name in ("all", "others"))
    )
    named = entries.join(columns, "shingle").checkpoint()
    ends = named.select("set_id").distinct()
    wanted = IdFilter(ends.join(sizes, "set_id").select("first_id"))
    sketches = docs.mapInArrow(_Sketches(wanted), _Sketches.schema).join(ends, "set_id", "left_semi").dropDuplicates(["set_id"])
    named = named.join(sketches, "set_id")

    def dealt(part: DataFrame, rare: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        part = part.select("shingle", "set_id", "n", "at", "component", "sketch", F.lit(rare).alias("rare"), block, each)
        return part.select("shingle", "all", "others", "set_id", "n", "at", "component", "sketch", "rare")

    blocks = dealt(named.where("component != largest"), True, "others", "all").unionByName(dealt(named, False, "all", "others"))
    product = blocks.groupBy("shingle", "all", "others").applyInArrow(_block_product(percent), "u long, v long")
    return product.distinct()


class _Links:
    """Pairs whose whole sets are similar enough."""

    schema = "u long, v long"

    def __init__(self, percent: int):
        self.percent = percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("set_u"), batch.column("set_v"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = int(np.count_nonzero(x[at] == y))
                kept.append(100 * shared >= self.percent * (len(x) + len(y) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))


def shared_entries(entries: DataFrame) -> DataFrame:
    """Those of ``entries(shingle, ...)`` whose shingle has more than one, with their number as ``rows``.

    Counts are combined before they are shuffled, and joined back, so that Spark can split the
    entries of a shingle that many sets share.
    """
    counts = entries.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1").checkpoint()
    repeated = IdFilter(counts.select("shingle"))

    def maybe_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(repeated.may_hold(batch.column("shingle")))

    # Most shingles have one entry, which the filter spares the shuffle.
    return entries.mapInArrow(maybe_shared, entries.schema).join(counts, "shingle")


def _entries(entries: DataFrame, side: str, *more: str) -> DataFrame:
    """The matrix entries as one ``side`` (u or v) of a product."""
    named = {"set_id": side, "at": f"at_{side}", "n": f"n_{side}"} | {name: f"{name}_{side}" for name in more}
    return entries.select("shingle", *(F.col(name).alias(new) for name, new in named.items()))


def _possible(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of the multiplied entries ``shared`` that may still link.

    Two sets of these sizes must share ``least`` shingles. The first one that they share is
    followed by all others, so it stands early enough in both; entries further back are left
    out. What a pair shares beyond the counted entries follows the last of them in both sets.
    """
    least = F.expr(f"({percent} * (n_u + n_v) + {99 + percent}) div {100 + percent}")
    early = shared.where((F.col("at_u") <= F.col("n_u") - least) & (F.col("at_v") <= F.col("n_v") - least))
    counts = early.groupBy("u", "v", "n_u", "n_v").agg(
        F.count("*").alias("counted"), F.max("at_u").alias("at_u"), F.max("at_v").alias("at_v")
    )
    later = F.least(F.expr("n_u - at_u - 1"), F.expr("n_v - at_v - 1"))
    return counts.where(F.col("counted") + later >= least).select("u", "v")


def _verified(pairs: DataFrame, docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(u, v)`` whose whole sets link, read from the texts of their first documents."""
    pairs = pairs.select("u", "v").checkpoint()
    ends = pairs.select(F.explode(F.array("u", "v")).alias("set_id")).distinct()
    wanted = IdFilter(ends.join(sizes, "set_id").select("first_id"))
    sets = docs.mapInArrow(_FullSets(wanted), _FullSets.schema).join(ends, "set_id", "left_semi")
    sets = sets.dropDuplicates(["set_id"]).persist(StorageLevel.DISK_ONLY)
    both = pairs
    for side in "uv":
        both = both.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    links = both.mapInArrow(_Links(percent), _Links.schema).checkpoint()
    sets.unpersist()
    return links


def _named_sets(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, set_id, n_shingles, prefix) of each row, and the lowest doc_id of each set's component."""
    docs = docs.select("doc_id", "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    prefixes = docs.mapInArrow(_Prefixes(frequent, percent), f"doc_id long, {_Prefixes.schema}").checkpoint()

    members = prefixes.where("doc_id is not null and set_id is not null")
    classes = members.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).checkpoint()
    sets = (
        members.join(classes.select("set_id", F.col("first_id").alias("doc_id")), ["set_id", "doc_id"])
        .select("set_id", "doc_id", F.col("n_shingles").cast("int").alias("n"), "prefix")
        .distinct()
        .checkpoint()
    )
    entries = shared_entries(sets.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle"))).checkpoint()

    # Crowded columns, mostly blocks of near copies: compare every set with the most central one,
    # which has the fewest shingles of its own.
    crowded = entries.where(F.col("rows") > LEADER_ROWS)
    weights = crowded.groupBy("set_id").agg(F.sum("rows").alias("weight"))
    central = F.max(F.struct("weight", "set_id", "at", "n")).alias("leader")
    leaders = crowded.join(weights, "set_id").groupBy("shingle").agg(central).select("shingle", "leader.*")
    led = _entries(leaders.checkpoint(), "u").join(_entries(crowded, "v"), "shingle").where("u != v")
    near = _verified(_possible(led, percent), docs, classes, percent)
    known = components(near).select(F.col("node").alias("set_id"), "component")

    # The product of all sets that aren't yet known to be connected, smaller ones on the left.
    labelled = entries.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    labelled = labelled.checkpoint()
    blocked = F.col("rows") > BLOCKED_ROWS
    crowded = _blocked_product(labelled.where(blocked), docs, classes, percent)
    labelled = labelled.where(~blocked)
    early = labelled.where(f"at <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent}")
    product = _entries(early, "u", "component").join(_entries(labelled, "v", "component"), "shingle")
    product = product.where("(n_u < n_v or n_u = n_v and u < v) and component_u != component_v")
    rest = _verified(_possible(product, percent).union(crowded).distinct(), docs, classes, percent)

    groups = components(near.unionByName(rest)).withColumnRenamed("node", "set_id")
    named = groups.join(classes, "set_id").select("set_id", "component", "first_id")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("lowest"))
    named = named.join(lowest, "component").select("set_id", "lowest")
    names = classes.join(named, "set_id", "left").select("set_id", F.coalesce("lowest", "first_id").alias("lowest"))
    return prefixes, names


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs(doc_id, text)``.

    Two documents link when 100 * shared shingles >= percent * shingles of either; a component
    is named by the smallest doc_id that links lead to. Texts that are null, empty or blank have
    no shingles and stand alone. Rows without a doc_id link with nothing and have a null
    component. Repeated rows come back as often as they are given; other columns are ignored.
    """
    scratch_root(docs.sparkSession)
    with shuffles_removed(docs.sparkSession):
        prefixes, names = _named_sets(docs, percent)
    return (
        prefixes.select("doc_id", "set_id", "n_shingles")
        .join(names, "set_id", "left")
        .select("doc_id", "n_shingles", F.expr("if(doc_id is null, null, coalesce(lowest, doc_id))").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of texts (see ``similar_groups``): the one with the smallest doc_id.

    Rows are told apart by doc_id and text together, so that repeated or missing doc_ids neither join
    nor protect different texts; a row without a doc_id stays only where its group has no other.
    Texts without shingles all stay. Other columns may have any names.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    found = similar_groups(docs.select(key.alias("doc_id"), "text"), percent)
    groups = found.groupBy(F.col("doc_id").alias("key"), "component_id", "n_shingles").agg(F.count("*").alias("copies"))
    members = groups.join(docs.select(key, "doc_id").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies", "n_shingles")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.key", (F.expr("first.copies > 1 and first.n_shingles > 0")).alias("repeated"))
    rows = docs.select(key, F.struct("*").alias("row")).join(kept.checkpoint(), "key")
    # Only rows that are repeated with their doc_id need another look.
    return rows.where("not repeated").unionByName(rows.where("repeated").dropDuplicates(["key"])).select("row.*")
