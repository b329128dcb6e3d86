"""Exact Jaccard join of texts by word shingles, through a token-group matrix.

Texts with equal shingle sets form a class with one representative.  Similar
representatives are partitioned into groups of bounded size by their smallest
shingle.  Every group is stored with its members' shingles as bitmaps, and with the
union of these.  The matrix holds, for each leading shingle of a text (see Routing),
the groups with such texts.

1. Routing: two sets that are similar enough share shingles among the first few
   of each in one fixed order of all shingles, so only those enter the matrix.
   Common shingles come last in that order, so boilerplate routes nothing.  The
   longer the texts, the more of these shingles two groups must share: texts
   that only quote the same phrase are told apart here, by numbers alone.
2. Bound: a text can only match inside a group if enough of its shingles occur
   in the group's union.  Texts and unions are first compared as small bitmaps:
   a bit that only the text has is a shingle that the union lacks.
3. Open: only groups that may hold a match are read as whole sets, and their
   members compared exactly.

No pair is lost, whatever groups or order are chosen; they only decide the
work.  What leaves a comparison are links that join components, not all pairs.

Texts without words have no shingles and are linked with nothing.  Rows that
share a doc_id are one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import GROUPS, TEXTS, give_memory_back, rows_at_once
from revlens.llm.components import connected_components
from revlens.llm.few_files import checkpoint_rows
from revlens.llm.membership import may_be_in
from revlens.session import fresh_dir

#: Shingles a task looks at together when it counts common ones.
COUNTED_SHINGLES = 1 << 20
#: Times a shingle must occur among those to count as common there.
COMMON_COUNT = 2
#: Length of the list of common shingles, the only thing that is broadcast.
COMMON_SHINGLES = 1 << 16
#: Shingles of all members of a group together; a longer text is alone in its group.
GROUP_SHINGLES = 1 << 16
#: Bytes of the members' bitmaps in one stored file of groups.
UNION_FILE_BYTES = 1 << 24
#: Similar sets share one leading shingle, and one more for each so many of their common shingles.
SHINGLES_PER_SHARED = 32

#: Texts whose shingle sets a worker holds at once.
SLICE_TEXTS = 500
#: Cells of the matrices in which members of two groups are compared, and members on a side of one.
COMPARED_CELLS = 1 << 21
COMPARED_MEMBERS = 1 << 10

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit codes of the text's shingles.

    Words are separated by ASCII white space and A-Z are lower-cased.  Fewer
    words than ``width`` make one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i : i + len(mixed)]) * _MIX[0]
        mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[1]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(start, SLICE_TEXTS)
    give_memory_back()


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most common shingles, rarest first; a bounded list that only sets an order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= COMMON_COUNT
            return pa.RecordBatch.from_arrays(
                [pa.array(codes[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py() or "", width))
                size += len(held[-1])
                if size >= COUNTED_SHINGLES:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    return top.column("shingle").to_numpy()[::-1].view(np.uint64).copy()


def shared_leading(size: int, percent: int) -> int:
    """How many leading shingles a set of that size shares with a similar one that is no smaller."""
    return 1 + size * percent // (100 * SHINGLES_PER_SHARED)


def fewest_leading(size: int, percent: int) -> int:
    """How many leading shingles a set of that size shares with any similar one, also a smaller one."""
    return shared_leading(-(-size * percent // 100), percent)


def leading_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a similar enough set must share some among its own leading ones.

    A set of n shingles can miss at most n - ceil(n * percent / 100) of them in
    a similar one.  With k more than that, two similar sets share k at least; where
    their k differ, the smaller one.
    """
    size = len(shingles)
    count = size - -(-size * percent // 100) + shared_leading(size, percent)
    if not len(common):
        return shingles[:count]
    place = np.minimum(np.searchsorted(common[:, 0], shingles), len(common) - 1)
    rank = np.where(common[place, 0] == shingles, common[place, 1] + np.uint64(1), np.uint64(0))
    return shingles[np.lexsort((shingles, rank))[:count]]


def size_step(size: int, percent: int) -> int:
    """The size class of a set; similar sets are at most one class apart."""
    # A little more than the largest ratio of two sizes, so rounding cannot part a pair.
    return int(math.log(size) / (math.log(100 / percent) + 1e-9))


def bitmap(shingles: np.ndarray, percent: int) -> bytes:
    """One bit per shingle, by its code; equally long for all sets of a size class."""
    largest = math.exp((size_step(len(shingles), percent) + 1) * (math.log(100 / percent) + 1e-9))
    length = 1 << max(6, math.ceil(math.log2(largest)))
    marks = np.zeros(length, bool)
    marks[(shingles & np.uint64(length - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def may_match(maps: np.ndarray, sizes: np.ndarray, union: np.ndarray, percent: int) -> bool:
    """False if no set of these bitmaps can be similar to one in a group with that union."""
    while len(union) > maps.shape[1]:
        union = union[: len(union) // 2] | union[len(union) // 2 :]
    while maps.shape[1] > len(union):
        maps = maps[:, : maps.shape[1] // 2] | maps[:, maps.shape[1] // 2 :]
    lacking = np.bitwise_count(maps & ~union).sum(axis=1)
    return bool((100 * (sizes - lacking) >= percent * sizes).any())


def describe_sets(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, content, least, step, bits, leading, shared, fewest): one row per document, whole texts read."""
    order = np.argsort(common, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast(np.column_stack([common[order], order.astype(np.uint64)]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text.as_py() or "", width) for text in batch.column("text")]
            leading = [leading_shingles(s, shared.value, percent).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([int(s[:1].view(np.int64)[0]) if len(s) else None for s in sets], pa.int64()),
                    pa.array([size_step(len(s), percent) if len(s) else None for s in sets], pa.int32()),
                    pa.array([bitmap(s, percent) if len(s) else None for s in sets], pa.binary()),
                    pa.array(leading, pa.list_(pa.int64())),
                    pa.array([shared_leading(len(s), percent) for s in sets], pa.int32()),
                    pa.array([fewest_leading(len(s), percent) for s in sets], pa.int32()),
                ],
                ["doc_id", "n_shingles", "content", "least", "step", "bits", "leading", "shared", "fewest"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe,
        "doc_id bigint, n_shingles bigint, content binary, least bigint, step int, bits binary, leading array<bigint>, shared int, fewest int",
    )


def partition_groups(sets: DataFrame) -> DataFrame:
    """The sets with a ``group``: similar sets together, about ``GROUP_SHINGLES`` per group at most.

    Sets with one smallest shingle and about one size belong together; a crowd
    is dealt into several groups.
    """
    # At most one crowd for each ``GROUP_SHINGLES``, so they are sent to the sets, which are not shuffled for them.
    crowds = (
        sets.groupBy("least", "step")
        .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("groups"))
        .filter("groups > 1")
    )
    dealt = F.pmod(F.xxhash64("doc_id"), F.coalesce("groups", F.lit(1)))
    return sets.join(F.broadcast(crowds), ["least", "step"], "left").withColumn("group", F.xxhash64("least", "step", dealt))


def shared_rows(groups: DataFrame) -> DataFrame:
    """(shingle, group, step, shared): the leading shingles that several groups have.

    Groups that have too few of them in common with all others together are left out.
    """
    same, own = Window.partitionBy("shingle"), Window.partitionBy("group")
    return checkpoint_rows(
        groups.select(F.explode("leading").alias("shingle"), "group", "step", "shared", "fewest")
        .withColumn("low", F.min("group").over(same))
        .withColumn("high", F.max("group").over(same))
        .filter("low < high")
        .groupBy("shingle", "group", "step")
        .agg(F.min("shared").alias("shared"), F.min("fewest").alias("fewest"))
        .withColumn("enough", F.count(F.lit(1)).over(own) >= F.min("fewest").over(own))
        .filter("enough")
        .select("shingle", "group", "step", "shared")
    )


def routed_groups(groups: DataFrame) -> DataFrame:
    """The pairs of groups (one, two) that have as many leading shingles in common as similar members would.

    Texts that only quote a phrase go here, before bitmaps or texts are shuffled for a pair;
    their pairs grow with the square of the number of texts.
    """
    matrix = shared_rows(groups)
    one, two = matrix.alias("one"), matrix.alias("two")
    meeting = one.join(
        two,
        (F.col("one.shingle") == F.col("two.shingle"))
        & (F.col("one.group") < F.col("two.group"))
        & (F.abs(F.col("one.step") - F.col("two.step")) <= 1),
    ).groupBy(F.col("one.group").alias("one"), F.col("two.group").alias("two"))
    return meeting.agg(
        F.count(F.lit(1)).alias("common"), F.min(F.least("one.shared", "two.shared")).alias("least")
    ).filter("common >= least").select("one", "two")


def store_unions(groups: DataFrame, size: int) -> DataFrame:
    """(group, maps, union): the bitmaps of each group's members, and of all their shingles together.

    ``size`` is about how many bytes the members' bitmaps take; it sets the number of files.
    """

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unions = [np.bitwise_or.reduce(_bitmaps(maps.values)[0], axis=0).tobytes() for maps in batch.column("maps")]
            yield batch.append_column("union", pa.array(unions, pa.binary()))

    maps = groups.groupBy("group").agg(F.collect_list(F.struct("n_shingles", "bits")).alias("maps"))
    schema = "group bigint, maps array<struct<n_shingles: bigint, bits: binary>>, union binary"
    store = fresh_dir(groups.sparkSession, "group-unions")
    maps.coalesce(math.ceil(size / UNION_FILE_BYTES) or 1).mapInArrow(unite, schema).write.parquet(store)
    return groups.sparkSession.read.parquet(store)


def bound_groups(pairs: DataFrame, stored: DataFrame, percent: int) -> DataFrame:
    """The pairs of groups (one, two) in which each may hold a set similar to one of the other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, left_union, right, right_union in zip(*(batch.column(i) for i in range(2, 6))):
                unions = (np.frombuffer(union.as_py(), np.uint8) for union in (right_union, left_union))
                kept.append(all(may_match(*_bitmaps(side.values), union, percent) for side, union in zip((left, right), unions)))
            yield batch.select(["one", "two"]).filter(pa.array(kept, pa.bool_()))

    side = lambda name, maps: stored.select(F.col("group").alias(name), F.col("maps").alias(maps), F.col("union").alias(f"{maps}_union"))
    rows = pairs.join(side("one", "left"), "one").join(side("two", "right"), "two")
    return rows.select("one", "two", "left", "left_union", "right", "right_union").mapInArrow(compare, "one bigint, two bigint")


def _bitmaps(group: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    maps = b"".join(group.field("bits").to_pylist())
    return np.frombuffer(maps, np.uint8).reshape(len(group), -1), group.field("n_shingles").to_numpy()


def linked_pairs(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray, percent: int, joined=lambda rows, columns: False
) -> Iterator[np.ndarray]:
    """Indices (i, j) of sets that are similar enough, in parts of bounded size.

    Only members that pass the bound by the other side's union are compared.  Parts whose
    rows and columns are all ``joined`` by then are left out.
    """
    unions = np.unique(left), np.unique(right)
    shared = np.intersect1d(*unions, assume_unique=True)
    if not len(shared):
        return

    def opened(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(shared, codes), len(shared) - 1)
        inside = shared[place] == codes
        owner = np.repeat(np.arange(len(sizes)), sizes)[inside]
        bound = np.bincount(owner, minlength=len(sizes))
        passing = 100 * bound >= percent * sizes
        return np.flatnonzero(passing), owner, place[inside]

    rows, row_owner, row_code = opened(left, left_sizes)
    columns, column_owner, column_code = opened(right, right_sizes)

    def matrix(members: np.ndarray, owner: np.ndarray, code: np.ndarray) -> np.ndarray:
        start, stop = np.searchsorted(owner, [members[0], members[-1] + 1])
        line = np.searchsorted(members, owner[start:stop])
        line = np.minimum(line, len(members) - 1)
        own = members[line] == owner[start:stop]
        dense = np.zeros((len(members), len(shared)), np.float32)
        dense[line[own], code[start:stop][own]] = 1
        return dense

    step = min(COMPARED_MEMBERS, max(1, COMPARED_CELLS // len(shared)))
    for i in range(0, len(rows), step):
        some = rows[i : i + step]
        upper = None
        for j in range(0, len(columns), step):
            others = columns[j : j + step]
            if joined(some, others):
                continue
            upper = matrix(some, row_owner, row_code) if upper is None else upper
            both = np.rint(upper @ matrix(others, column_owner, column_code).T).astype(np.int64)
            either = left_sizes[some][:, None] + right_sizes[others][None, :] - both
            a, b = np.nonzero(100 * both >= percent * either)
            yield np.column_stack([some[a], others[b]])


def joining_links(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """(a, b): as few links between the members (ids, parts, codes, sizes) of two groups as join all that are linked.

    Members with one part are joined from the start.
    """
    names, first, place = np.unique(np.concatenate([left[0], right[0]]), return_index=True, return_inverse=True)
    rows, columns = place[: len(left[0])], place[len(left[0]) :]
    _, least, part = np.unique(np.concatenate([left[1], right[1]])[first], return_index=True, return_inverse=True)
    root, kept = least[part], [np.empty((0, 2), np.int64)]

    def joined(some: np.ndarray, others: np.ndarray) -> bool:
        first = root[rows[some[0]]]
        return bool((root[rows[some]] == first).all() and (root[columns[others]] == first).all())

    for found in linked_pairs(*left[2:], *right[2:], percent, joined):
        a, b = rows[found[:, 0]], columns[found[:, 1]]
        while len(apart := np.flatnonzero(root[a] != root[b])):
            a, b = a[apart], b[apart]
            # Every part but the smallest hangs itself on a smaller one, by one of its links.
            high, pick = np.unique(np.maximum(root[a], root[b]), return_index=True)
            above = np.arange(len(names))
            above[high] = np.minimum(root[a], root[b])[pick]
            while (above[above] != above).any():
                above = above[above]
            root = above[root]
            kept.append(np.column_stack([names[a[pick]], names[b[pick]]]))
    return np.concatenate(kept)


def open_groups(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join members of each pair of groups (one, two) with different parts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((0, 2), np.int64)]
            for row in range(batch.num_rows):
                sides = []
                for name in ("left", "right"):
                    group = batch.column(name)[row].values
                    codes = group.field("shingles")
                    sizes = np.diff(codes.offsets.to_numpy())
                    first, last = codes.offsets[0].as_py(), codes.offsets[-1].as_py()
                    ids = (group.field(name).to_numpy() for name in ("doc_id", "part"))
                    sides.append((*ids, codes.values.to_numpy()[first:last], sizes))
                links.append(joining_links(*sides, percent))
            a, b = np.concatenate(links).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        give_memory_back()

    rows = (
        pairs.join(members.select(F.col("group").alias("one"), F.col("members").alias("left")), "one")
        .join(members.select(F.col("group").alias("two"), F.col("members").alias("right")), "two")
        .select("left", "right")
    )
    with rows_at_once(pairs.sparkSession, GROUPS):
        return checkpoint_rows(rows.mapInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Texts are linked when their intersection is at least ``percent`` of their
    union; ``component_id`` is the smallest doc_id that links reach.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    store = fresh_dir(spark, "shingle-sets")
    with rows_at_once(spark, TEXTS):
        describe_sets(docs, common_shingles(docs, width), width, percent).write.parquet(store)
    sets = spark.read.parquet(store)
    worded = sets.filter("n_shingles > 0")
    classes = worded.groupBy("content").agg(F.min("doc_id").alias("first"))
    first = classes.select(F.col("first").alias("doc_id")).distinct()
    # Leading shingles are the bulk of these rows, so copies are left out of them where they are read; a few may stay.
    routes = partition_groups(worded.filter(may_be_in(first, "doc_id")))
    groups = routes.drop("leading").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "content"])

    crowded = groups.groupBy("group").count().filter("count > 1").select(F.col("group").alias("one"), F.col("group").alias("two"))
    size = sets.agg(F.sum(F.length("bits"))).first()[0] or 0
    with rows_at_once(spark, GROUPS):
        pairs = checkpoint_rows(bound_groups(routed_groups(routes), store_unions(groups, size), percent).unionByName(crowded))

    wanted = pairs.select(F.explode(F.array("one", "two")).alias("group")).distinct()
    chosen = checkpoint_rows(groups.select("doc_id", F.col("doc_id").alias("part"), "group").join(wanted, "group", "left_semi"))
    components = connected_components(open_groups(pairs, group_members(docs, chosen, width), percent))
    of_class = classes.join(components, F.col("first") == F.col("node"), "left").select(
        "content", F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(of_class, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that links join to a document with a smaller id.

    Rows without a doc_id stay.  Rows that share a doc_id are one document, which
    stays or goes whole; of its rows with equal texts one stays.
    """
    found = similar_documents(docs, width, percent).groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    touched = checkpoint_rows(found.filter("not first or rows > 1").select("doc_id", "first"))
    near = may_be_in(touched.select("doc_id"), "doc_id")
    rest = docs.filter(near).join(touched.filter("not first"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.filter(~near).unionByName(rest.select(*[F.col(f"`{c}`") for c in docs.columns]))


def group_members(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """(group, members): the whole shingle sets of each group's documents; ``chosen`` has doc_id, part and group."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text.as_py() or "", width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(sets, pa.list_(pa.int64()))], ["group", "doc_id", "part", "shingles"]
            )

    near = docs.filter(may_be_in(chosen.select("doc_id"), "doc_id"))
    rows = near.join(chosen, "doc_id").select("group", "doc_id", "part", "text")
    sets = rows.mapInArrow(read, "group bigint, doc_id bigint, part bigint, shingles array<bigint>")
    return sets.groupBy("group").agg(F.collect_list(F.struct("doc_id", "part", "shingles")).alias("members"))
