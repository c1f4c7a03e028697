"""Near-duplicate documents by a chosen-path set similarity join over word shingles.

Each document becomes its set of word shingles.  A forest of independent
trees groups similar sets: every node picks a few of the 32 minwise tokens of
its members' signatures and sends each member to the child named by its own
token, so two sets stay together with a chance that grows with their
similarity.  A node with few members is compared exhaustively on one-bit
minwise sketches; a larger one branches again, or is compared in pairs of
blocks where that is less work.  Groups that look alike are then compared in
full, on their whole shingle sets.

Equal sets are collapsed before the trees, so thousands of exact copies cost
as much as one document.  Pairs are compared inside a task and never emitted:
a group leaves as one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.llm.components import connected_components
from larder.llm.staging import materialise

TOKENS = 32  # minwise tokens kept for the trees
SKETCH_BITS = 512  # one-bit minwise sketches
TREES = 4
BRANCHES = 2  # tokens picked at each node; with one, a similar pair would part for good within a few levels
NODE_LIMIT = 1500  # members that one node compares exhaustively
SMALL_GROUP = 64  # likely groups up to this size are merged across nodes
DEEPEST = 8  # a node that is still larger after so many levels is compared block by block
FIRST_BLOCKS = 4  # a node of the first level with up to so many blocks is, too; the number doubles with each level

SIGNATURES = "id long, n_shingles long, set_a long, set_b long, tokens array<int>, sketch binary"


def signatures(docs: DataFrame, size: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of its distinct shingles, a 128-bit key of the set, minwise tokens and the sketch."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.WordHasher()
        for batch in W.slices(batches, text):
            sets = W.shingles(hasher([t.lower() for t in W.as_bytes(batch.column(text))]), size)
            least = np.full((len(sets), SKETCH_BITS), 0xFFFFFFFF, np.uint32)
            for row, items in enumerate(sets):
                short = (items >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(short), 512):
                    hashed = short[None, k : k + 512] * factor[:, None] + shift[:, None]
                    np.minimum(least[row], hashed.min(1), out=least[row])
            bits = (least * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_column).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(W.mix(s + np.uint64(1)), initial=np.uint64(0)) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * TOKENS),
                        pa.array(np.ascontiguousarray(least[:, :TOKENS]).view(np.int32).ravel()),
                    ),
                    pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "tokens", "sketch"],
            )

    return docs.select(id_column, text).mapInArrow(run, SIGNATURES)


def _children(members: DataFrame) -> DataFrame:
    """Send each member of a node to the children that the node's picked tokens name; columns ``node``, ``id``."""
    picked = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(BRANCHES)]
    child = [F.xxhash64("node", pick, F.element_at("tokens", pick + 1)) for pick in picked]
    return members.select(F.explode(F.array_distinct(F.array(*child))).alias("node"), "id")


def small_nodes(sets: DataFrame) -> DataFrame:
    """Grow the trees over ``sets`` until every node is small; returns ``node``, ``id`` of nodes with company.

    A larger node whose members hardly part would send each of them down twice
    as many paths at every level.  It is compared in pairs of blocks instead,
    each half a node's limit: that finds every pair its branches could find.
    """
    roots = F.explode(F.array(*[F.lit(1 << 40 | tree).cast("long") for tree in range(TREES)]))
    members, leaves = sets.select("id", "tokens", roots.alias("node")), []
    blocks = F.ceil(F.col("count") / (NODE_LIMIT // 2)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit("block")), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("node", F.least("block", other), F.greatest("block", other)))
    for depth in range(DEEPEST):
        children = materialise(_children(members), "nodes")
        counts = materialise(children.groupBy("node").count().where("count > 1"), "node-sizes")
        small = counts.where(F.col("count") <= NODE_LIMIT)
        leaves.append(children.join(small.select("node"), "node", "left_semi"))
        large = counts.where(F.col("count") > NODE_LIMIT).withColumn("blocks", blocks)
        if large.isEmpty():
            break
        in_blocks = F.lit(depth == DEEPEST - 1) | (F.col("blocks") <= FIRST_BLOCKS << depth)
        dense = children.join(large.where(in_blocks).select("node", "blocks"), "node").withColumn("block", block)
        leaves.append(dense.select(F.explode(pairs).alias("node"), "id"))
        large = large.where(~in_blocks)
        if large.isEmpty():
            break
        members = children.join(large.select("node"), "node", "left_semi").join(sets.select("id", "tokens"), "id")
    return _union(leaves)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """From rows sorted by ``key``: tables of whole groups, with the first row and the length of each group."""
    rest, batch = None, next(batches, None)
    while batch is not None:
        following = next(batches, None)
        table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks()
        keys = table[key].to_numpy()
        end = len(keys) if following is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = table.slice(end).combine_chunks().to_batches()[0] if end < len(keys) else None
        if end:
            starts = np.flatnonzero(np.r_[True, keys[1:end] != keys[: end - 1]])
            yield table.slice(0, end), starts, np.diff(np.r_[starts, end])
        batch = following


def _labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``size`` members reaches over the links left-right."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, right, label[left])
        np.minimum.at(label, left, label[right])
        label = label[label]
        if (label == before).all():
            return label


def likely_groups(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the members of every node on their sketches; returns the members of likely groups as ``key``, ``id``.

    Two sets of the wanted similarity fall below the sketch threshold with a
    chance of about 1 in 30,000 (four standard deviations).  A small group is
    named after its first member, so that it is the same group whichever node
    found it; a large one stays within its node, which bounds its size.
    """
    agree = (1 + similarity) / 2
    least = SKETCH_BITS * agree - 4 * (SKETCH_BITS * agree * (1 - agree)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, length in _whole_groups(batches, "node"):
            node, ids, sizes = (table[name].to_numpy() for name in ("node", "id", "n_shingles"))
            bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)

            def alike(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                near = np.minimum(sizes[left], sizes[right]) >= similarity * np.maximum(sizes[left], sizes[right])
                left, right = left[near], right[near]
                near = SKETCH_BITS - np.bitwise_count(bits[left] ^ bits[right]).sum(1, dtype=np.int64) >= least
                return left[near], right[near]

            keys, members = [], []
            few = np.repeat(length <= 8, length)
            for gap in range(1, min(8, len(ids))):
                left = np.flatnonzero((node[:-gap] == node[gap:]) & few[:-gap])
                left, right = alike(left, left + gap)
                first = np.minimum(ids[left], ids[right])
                keys += [first, first]
                members += [ids[left], ids[right]]
            for start, count in zip(starts[length > 8].tolist(), length[length > 8].tolist()):
                parts = []
                for row in range(0, count, 64):
                    left, right = np.meshgrid(np.arange(row, min(row + 64, count)), np.arange(row + 1, count), indexing="ij")
                    parts.append(alike(start + left[right > left], start + right[right > left]))
                left, right = (np.concatenate(part) - start for part in zip(*parts))
                label = _labels(count, left, right)
                size, own = np.bincount(label, minlength=count)[label], ids[start : start + count]
                least_id = np.full(count, np.iinfo(np.int64).max)
                np.minimum.at(least_id, label, own)
                name = np.where(size <= SMALL_GROUP, least_id[label], W.mix(least_id[label].view(np.uint64) ^ W.mix(node[start : start + 1].view(np.uint64))).view(np.int64))
                keys.append(name[size > 1])
                members.append(own[size > 1])
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(members))], names=["key", "id"])

    return (
        nodes.join(sets.select("id", "n_shingles", "sketch"), "id")
        .repartition("node").sortWithinPartitions("node")
        .select("node", "id", "n_shingles", "sketch")
        .mapInArrow(run, "key long, id long").distinct()
    )


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of several sets, the first one it is linked with, directly or over others; compares every pair in full."""
    size, sizes = len(sets), np.array([len(s) for s in sets])
    if size == 2:
        both = np.sort(np.concatenate(sets))
        shared = np.array([[0, (both[1:] == both[:-1]).sum()], [0, 0]])
    else:
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, column = np.repeat(np.arange(size), sizes)[count[column] > 1], column[count[column] > 1]
        _, column = np.unique(column, return_inverse=True)
        order, shared = np.argsort(column, kind="stable"), np.zeros((size, size), np.float32)
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            held = np.zeros((size, 4096), np.float32)
            held[row[a:b], column[a:b] - start] = 1
            shared += held @ held.T
    union = sizes[:, None] + sizes - shared
    left, right = np.nonzero(np.triu(100 * shared >= percent * union, 1))
    return _labels(size, left, right)


def confirmed(groups: DataFrame, docs: DataFrame, size: int, percent: int, id_column: str, text: str) -> DataFrame:
    """Compare the full shingle sets within every likely group; returns links ``a``, ``b`` that join what belongs together.

    Two sets are linked if they share at least ``percent`` per cent of their
    union.  A group of many linked sets gives one link for each but its first.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.WordHasher()
        for batch in W.slices(batches, text):
            sets = W.shingles(hasher([t.lower() for t in W.as_bytes(batch.column(text))]), size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "items"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, length in _whole_groups(batches, "key"):
            ids, links = table["id"].to_numpy(), [np.zeros((2, 0), np.int64)]
            for start, count in zip(starts.tolist(), length.tolist()):
                sets = [np.frombuffer(s, np.uint64) for s in table["items"].slice(start, count).to_pylist()]
                own = ids[start : start + count]
                links.append(np.stack([own, own[_linked(sets, percent)]]))
            a, b = np.concatenate(links, 1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text).join(groups.select("id").distinct(), "id", "left_semi")
    sets = materialise(texts.mapInArrow(shingle, "id long, items binary"), "shingles")
    return (
        groups.join(sets, "id").repartition("key").sortWithinPartitions("key")
        .select("key", "id", "items").mapInArrow(verify, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find groups of near-duplicate documents.

    Two documents are linked when their sets of distinct ``size``-word
    shingles (A-Z lower-cased) share at least ``percent`` per cent of their
    union.  Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    row with that id).

    A text of fewer words counts as one shingle.  A missing or wordless text
    has no shingles and no links.  Rows without an id are left out; rows that
    repeat an id share one component.  Other columns are ignored.
    """
    whole = docs.where(F.col(id_column).isNotNull())
    found = materialise(signatures(whole, size, id_column, text), "signatures")
    filled, key = found.where("n_shingles > 0"), ["set_a", "set_b", "n_shingles"]
    firsts = materialise(filled.groupBy(*key).agg(F.min("id").alias("first")), "distinct-sets")
    sets = filled.join(firsts.select(F.col("first").alias("id"), *key), ["id", *key], "left_semi").dropDuplicates(["id"])
    sets = materialise(sets, "sets")
    likely = materialise(likely_groups(small_nodes(sets), sets, percent / 100), "likely-groups")
    links = confirmed(likely, whole, size, percent, id_column, text)
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    named = firsts.join(groups, "first", "left").select(*key, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return found.select("id", *key).join(named, key, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
