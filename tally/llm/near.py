"""Find near-duplicate documents by min-max hashing and link them into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm import textbytes as tb
from tally.llm.components import connected_components
from tally.session import cut_lineage

# Every permutation gives two signature values, the smallest and the largest
# hash. Two sets of similarity s agree on each value with probability s, so at
# 0.85 a pair misses all 32 bands of 6 values less than once in 3 million.
PERMUTATIONS = 96
VALUES = 2 * PERMUTATIONS
BAND_VALUES = 6
BANDS = VALUES // BAND_VALUES

# In a bucket, sorted by the rest of the signature, a document is compared with
# so many before it. Of those alike enough the nearest is checked first; the
# others only if that left the two documents apart. In wider buckets, those who
# share one of their rarest shingles are then compared, in blocks of so many.
REACH = 64
NEAREST = 1
BLOCK = 1024

# Documents in a bucket are compared by sketches: the set's hashes fall into so
# many bins, and a byte of the smallest in each is kept. For sets smaller than
# that a sketch is nearly the set itself.
BINS = 512

# Shingles are counted in so many bins, so the counts fit every task at any size.
COUNTERS = 1 << 20

# So many ids, of 8 bytes each, are sent to the texts; more meet them in a shuffle.
FEW_IDS = 2_000_000

# A set that more than one in so many documents has is sent to all tasks. There
# are never more of them than this.
COMMON_SETS = 1000

# The two hashes that stand for a document's whole shingle set.
SET = ["set_a", "set_b"]

_draw = np.random.RandomState(7)
_FACTOR = _draw.randint(0, 2**31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draw.randint(0, 2**31, PERMUTATIONS).astype(np.uint32)
_KEY = _draw.randint(1, 2**62, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, in runs of rows. A-Z
    are lower-cased first."""
    for first, last, text, offsets in tb.text_slices(column):
        text = tb.LOWER[text]
        starts, _, first_word = tb.word_bounds(text, offsets)
        shingles, at = tb.shingle_hashes(tb.run_hashes(text, starts), first_word, width)
        yield [np.unique(shingles[at[i]:at[i + 1]]) for i in range(last - first)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest and largest hash of each (non-empty) set under every permutation."""
    low = np.concatenate(sets).astype(np.uint32)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), dtype=np.uint32)
    for k in range(PERMUTATIONS):
        moved = low * _FACTOR[k] + _SHIFT[k]
        out[:, k] = np.minimum.reduceat(moved, begin)
        out[:, PERMUTATIONS + k] = np.maximum.reduceat(moved, begin)
    return out


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One byte for each bin of a sorted set: 0 where it is empty, else 1 to 255."""
    out = np.zeros(BINS, dtype=np.uint8)
    bins, first = np.unique(hashes // np.uint64(2**64 // BINS), return_index=True)
    out[bins.astype(np.int64)] = hashes[first] % np.uint64(255) + np.uint64(1)
    return out


def alikeness(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """For rows of two tables of sketches: the estimated similarity, and whether
    it allows for `share`. `sizes` are the sizes of both sets together.

    Bins draw from the union without putting back, so the estimate's variance
    falls to nothing as the bins outnumber the union. Four standard deviations
    and one bin are allowed for."""
    filled = np.maximum(((one | other) != 0).sum(axis=1), 1)
    same = ((one == other) & (one != 0)).sum(axis=1)
    union = np.maximum(sizes / (1 + share), filled)
    spread = np.sqrt(share * (1 - share) * (union / filled - 1) / np.maximum(union - 1, 1))
    return same / filled, same + 1 >= filled * (share - 4 * spread)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column(1), width):
                ids = batch.column(0).slice(at, len(sets))
                at += len(sets)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                values = signatures([sets[i] for i in full]) if len(full) else np.empty((0, VALUES), np.uint32)
                keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
                keys[full] = tb.mix((values * _KEY).reshape(len(full), BANDS, BAND_VALUES).sum(axis=2)
                                    + np.arange(BANDS, dtype=np.uint64))
                marks = np.zeros((len(sets), VALUES), dtype=np.uint8)
                marks[full] = values
                of_set = np.array([(int(tb.mix(s).sum()), int(tb.mix(s * np.uint64(5)).sum())) for s in sets],
                                  dtype=np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(sizes), pa.array(of_set[:, 0]), pa.array(of_set[:, 1]),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.view(np.int64).ravel()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "marks", "sketch", "keys"])
    return sign


def _neighbours(share: float, nearest: int):
    """Pairs of alike documents in rows sorted by (key, rest of the signature).
    Documents that are in one group already are no pair."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]
            rows.append(np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8).reshape(-1, BINS))
            fresh = 0
            if held is not None:
                fresh = len(held[0])
                rows = list(map(np.concatenate, zip(held, rows)))
            held = [column[-REACH:] for column in rows]
            key, node, group, size, sketches = rows
            later, earlier, alike = [], [], []
            at = np.arange(max(fresh, 1), len(key))
            for lag in range(1, REACH + 1):
                at = at[at >= lag]
                at = at[key[at] == key[at - lag]]
                if not len(at):
                    break
                apart = at[group[at] != group[at - lag]]
                near, use = alikeness(sketches[apart], sketches[apart - lag], size[apart] + size[apart - lag], share)
                later.append(apart[use])
                earlier.append(apart[use] - lag)
                alike.append(near[use])
            if not later:
                continue
            later, earlier, alike = map(np.concatenate, (later, earlier, alike))
            order = np.lexsort((-alike, later))
            later, earlier = later[order], earlier[order]
            place = np.arange(len(later)) - np.searchsorted(later, later)
            x, y = node[later[place < nearest]], node[earlier[place < nearest]]
            pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["x", "y"])
    return scan


def _block_pairs(share: float):
    """Pairs of alike documents in rows sorted by (key, block, visits): every
    visitor of a block meets the documents of other groups that live there, if
    the smaller of the two is indexed under the key."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, living = None, []
        for batch in batches:
            place_of = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3, 7)]
            rows.append(np.frombuffer(b"".join(batch.column(7).to_pylist()), dtype=np.uint8).reshape(-1, BINS))
            starts = np.flatnonzero(np.any(place_of[1:] != place_of[:-1], axis=1)) + 1
            for first, last in zip([0, *starts], [*starts, len(place_of)]):
                here, visits = tuple(place_of[first, :2]), place_of[first, 2]
                if here != place:
                    place, living = here, []
                if not visits:
                    living.append([column[first:last] for column in rows])
                    continue
                if not living:
                    continue
                living = [list(map(np.concatenate, zip(*living)))]
                node, group, size, indexed, sketches = living[0]
                for visitor, of_group, of_size, of_index, of_sketch in zip(*(column[first:last] for column in rows)):
                    # Sets of too different sizes cannot be alike.
                    near = np.flatnonzero((group != of_group) & (size >= share * of_size) & (of_size >= share * size)
                                          & np.where(size <= of_size, indexed, of_index))
                    _, use = alikeness(sketches[near], of_sketch, size[near] + of_size, share)
                    found = node[near[use]]
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(found, visitor)), pa.array(np.maximum(found, visitor))], names=["x", "y"])
    return meet


@F.arrow_udf(T.LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many hashes two packed sorted sets have in common."""
    read = lambda value: np.frombuffer(value.as_py(), dtype=np.uint64)
    return pa.array([len(np.intersect1d(read(a), read(b), assume_unique=True)) for a, b in zip(left, right)], pa.int64())


def _packed_sets(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "shingles"])
                at += len(sets)
    return pack


def _sets_of(docs: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the documents whose doc_id is in `named`."""
    named = cut_lineage(named.distinct())
    if named.count() <= FEW_IDS:
        named = F.broadcast(named)
    return cut_lineage(docs.join(named, "doc_id", "left_semi").select("doc_id", "text")
                       .mapInArrow(_packed_sets(width), "node long, shingles binary"))


def confirmed_links(docs: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """Those (x, y) of `pairs` whose whole shingle sets are alike enough."""
    sets = _sets_of(docs, pairs.select(F.col("x").alias("doc_id")).union(pairs.select("y")), width)
    both = (pairs.join(sets.select(F.col("node").alias("x"), F.col("shingles").alias("of_x")), "x")
            .join(sets.select(F.col("node").alias("y"), F.col("shingles").alias("of_y")), "y"))
    common = F.col("common")
    union = (F.octet_length("of_x") + F.octet_length("of_y")) / 8 - common
    return both.withColumn("common", _common("of_x", "of_y")).filter(100 * common >= percent * union).select("x", "y")


def _alike_pairs(members: DataFrame, percent: int, nearest: int) -> DataFrame:
    """Distinct (x, y) of documents in different groups that share a bucket and
    whose sketches do not rule out `percent`. Wide buckets are dealt out by the
    order inside them too, so one that holds most documents is many tasks;
    others stay whole, as nothing else compares what a cut would part."""
    inside = F.when(F.col("n") > REACH, F.col("rest"))
    return cut_lineage(members.repartitionByRange("key", inside).sortWithinPartitions("key", "rest")
                       .select("key", "node", "group", "n_shingles", "sketch")
                       .mapInArrow(_neighbours(percent / 100, nearest), "x long, y long").distinct())


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets hold a shingle of each bin."""
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint64)
        counts = np.bincount(shingles.astype(np.int64) % COUNTERS, minlength=COUNTERS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bin", "n"])


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, and how many of them index it.

    With all sets in one order of shingles, two that have `percent` of their
    union in common share a shingle among the first few of both: the smaller has
    it among those that index it, the larger among all that are returned. The
    more a set may differ from another, the more these are."""
    size = len(shingles)
    order = np.lexsort((shingles, counts[shingles.astype(np.int64) % len(counts)]))
    most = size - -(-percent * size // 100) + 1
    return shingles[order[:most]], size - -(-2 * percent * size // (100 + percent)) + 1


def _file_under_rarest(counts: np.ndarray, percent: int):
    """(key, node, indexed): every set under its rarest shingles, without those
    that no other set has."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, value in zip(batch.column(0), batch.column(1)):
                keys, index = rarest(np.frombuffer(value.as_py(), "u8"), counts, percent)
                shared = counts[keys.astype(np.int64) % len(counts)] > 1
                indexed = np.arange(len(keys)) < index
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[shared].view(np.int64)), pa.array(np.full(shared.sum(), node.as_py())),
                     pa.array(indexed[shared])], names=["key", "node", "indexed"])
    return file


def _several_groups(members: DataFrame) -> DataFrame:
    """Every key that indexes a document and has documents of several groups: how
    many, the largest group, and whether fewer are indexed than are outside it."""
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("n"), F.count_if("indexed").alias("indexed"))
    return (sizes.groupBy("key").agg(F.sum("n").alias("of_key"), F.count("*").alias("groups"),
                                     F.sum("indexed").alias("index"), F.max(F.struct("n", "group")).alias("largest"))
            .filter("groups > 1 and index > 0")
            .select("key", "of_key", F.col("largest.group").alias("largest"),
                    (F.col("index") < F.col("of_key") - F.col("largest.n")).alias("few_indexed")))


def _pairs_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Distinct (x, y) of documents in different groups that share a key, under
    which the smaller is indexed, and whose sketches do not rule out `percent`.

    A key's documents live in blocks. Either those that it indexes or those
    outside its largest group visit every block, whichever are fewer: both cover
    all such pairs."""
    rows = members.join(_several_groups(members), "key").withColumn("blocks", F.ceil(F.col("of_key") / BLOCK))
    columns = ["node", "group", "n_shingles", "indexed", "sketch"]
    living = rows.select("key", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(0).alias("visits"), *columns)
    visiting = (rows.filter(F.when(F.col("few_indexed"), F.col("indexed")).otherwise(F.col("group") != F.col("largest")))
                .select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                        F.lit(1).alias("visits"), *columns))
    return cut_lineage(living.unionByName(visiting).repartition("key", "block")
                       .sortWithinPartitions("key", "block", "visits")
                       .mapInArrow(_block_pairs(percent / 100), "x long, y long").distinct())


def _wide_bucket_pairs(docs: DataFrame, members: DataFrame, percent: int, width: int) -> DataFrame:
    """Distinct (x, y) like those of `_alike_pairs`, of documents in buckets wider
    than its reach, whatever their distance there.

    Such a bucket may be a template that thousands of documents fill in, each
    too different from the others. What they have in common is frequent, so
    they are filed under their rarest shingles instead, and hardly meet."""
    wide = _several_groups(members.withColumn("indexed", F.lit(True))).filter(F.col("of_key") > REACH).select("key")
    nodes = cut_lineage(members.join(wide, "key", "left_semi").select("node", "group", "n_shingles", "sketch")
                        .dropDuplicates(["node"]))
    sets = _sets_of(docs, nodes.select(F.col("node").alias("doc_id")), width)
    counted = (sets.select("shingles").mapInArrow(_count_shingles, "bin long, n long")
               .groupBy("bin").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    filed = cut_lineage(sets.mapInArrow(_file_under_rarest(counts, percent), "key long, node long, indexed boolean")
                        .join(nodes.select("node", "group"), "node"))
    met = filed.join(_several_groups(filed).select("key"), "key", "left_semi")
    return _pairs_in_blocks(met.join(nodes.drop("group"), "node"), percent)


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links."""
    return connected_components(links.unionByName(groups.select(F.col("node").alias("x"), F.col("component").alias("y"))))


def _with_set(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Every document with the columns of its set. A set that many documents have
    is taken to them, so that they stay spread over all tasks."""
    common = F.broadcast(sets.filter(F.col("n_docs") > signed.count() / COMMON_SETS))
    return (signed.join(common, SET)
            .unionByName(signed.join(common, SET, "left_anti").join(sets, SET)))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, text: str = "text") -> DataFrame:
    """The group of near-duplicates every document belongs to.

    A document is the set of its distinct runs of `width` words, A-Z
    lower-cased; one with fewer words is their whole sequence. Two documents
    are linked when their sets have at least `percent` of their union in
    common, and a group is what links connect.

    Documents with equal sets are one node. Each node's min-max signature is cut
    into bands; nodes equal in a band share a bucket. Inside a bucket nodes
    are sorted by the rest of their signatures, which puts the most alike side
    by side, and compared with those near them: n steps join a large group of n
    copies. What is still apart in buckets wider than that is then compared
    wherever two nodes share one of their rarest runs, which all alike ones do.
    Every pair that may be alike enough is confirmed on the two whole sets,
    unless confirmed links already connect it.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (whether that is the document itself). Texts that are null or have no
    word have an empty set and are linked with nothing. Rows repeating an id
    are one document. A null id is linked with nothing, named by null and kept.
    An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"))
    signed = cut_lineage(docs.mapInArrow(
        _sign(width), "doc_id long, n_shingles long, set_a long, set_b long, marks binary, sketch binary, keys array<long>"))
    classes = signed.groupBy(*SET).agg(F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("node"),
                                       F.count("*").alias("n_docs"))
    # The id is part of the key, so documents with equal sets do not meet in one task.
    nodes = (signed.withColumnRenamed("doc_id", "node").join(classes, [*SET, "node"])
             .select("node", "n_shingles", "marks", "sketch", "keys"))
    placed = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    rest = F.concat(F.substring("marks", F.col("band") * BAND_VALUES + 1, F.lit(VALUES)),
                    F.substring("marks", F.lit(1), F.col("band") * BAND_VALUES))
    members = cut_lineage(placed.join(shared, "key").join(nodes.drop("keys"), "node")
                          .select("key", "n", "node", "n_shingles", "sketch", rest.alias("rest")))
    pairs = _alike_pairs(members.withColumn("group", F.col("node")), percent, NEAREST)
    links = confirmed_links(docs, pairs, percent, width)
    groups = connected_components(links)
    for find in (lambda grouped: _alike_pairs(grouped, percent, REACH),
                 lambda grouped: _wide_bucket_pairs(docs, grouped, percent, width)):
        grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
        others = find(grouped).join(pairs, ["x", "y"], "left_anti")
        groups = _joined(groups, confirmed_links(docs, others, percent, width))
        pairs = pairs.unionByName(others)
    groups_of_sets = cut_lineage(classes.join(groups, "node", "left")
                                 .select(*SET, "n_docs", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    known = F.col("doc_id").isNotNull()
    return (_with_set(signed.select("doc_id", "n_shingles", *SET), groups_of_sets)
            .select("doc_id", "n_shingles", F.when(known, component).alias("component_id"),
                    (~known | F.col("doc_id").eqNullSafe(component)).alias("kept")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with all their columns."""
    kept = near_duplicates(docs, percent).filter("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
