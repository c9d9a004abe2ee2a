"""Groups of near-duplicate documents by a chosen-path similarity join.

Every document's set of word shingles is summed up by minwise tokens. In each of
several independent trees a document walks down from the root, at every node
following one of its minwise tokens, or sometimes two, chosen by the node.
Similar sets keep meeting; others part after a few steps. Nodes with few
documents are compared exhaustively, large ones branch again. The number of
trees is set so that a pair at the similarity threshold is missed about once in
ten thousand times. Similar documents part more often the deeper they walk, so
those that meet in large nodes walk more trees.

Documents with equal sets are one vertex from the start, so a text copied a
million times is compared once. Pairs are confirmed on the full sets. First every
document is paired with the earlier one closest to it, which already holds most
groups together. After that only those pairs count that would still join two
different groups; the others can change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import component_stars
from kirana.llm.frames import Batches, map_batches, stored, table
from kirana.llm.words import NOT_BLANK, Words, mix, word_blocks

TREES = 8
#: Trees for documents in large nodes, enough for pairs that must meet at ``DEEPEST``.
DEEP_TREES = 24
TOKENS = 64  # minwise tokens to branch on
BITS = 128  # one-bit minwise sketch to compare by
#: Sketch bits in which sets at the threshold similarity of 0.8 may differ:
#: 12.8 expected, and four and a half standard deviations more.
BITS_APART = 28
#: 64-bit words of the parity sketch. Every shingle flips one bit, so two
#: sketches never differ in more bits than the sets do in shingles.
PARITY_WORDS = 8
SKETCHES = ["sketch1", "sketch2"]
PARITIES = [f"parity{i}" for i in range(1, PARITY_WORDS + 1)]
#: What documents are compared by.
FACTS = ["n_shingles", *SKETCHES, *PARITIES]
#: Nodes of up to this many documents are compared exhaustively. That takes some ten
#: microseconds a document, less than walking on in all trees.
SMALL_NODE = 4096
DEEPEST = 6
_MULTIPLIERS = mix(np.arange(1, BITS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, in (row, hash) order. A row with
    fewer words than ``size`` has them all as one shingle."""
    found = [words.runs(size)]
    for short in range(1, size):
        value, at = words.runs(short)
        whole = words.counts[words.rows_of(at)] == short
        found.append((value[whole], at[whole]))
    value = np.concatenate([v for v, _ in found])
    row = words.rows_of(np.concatenate([at for _, at in found]))
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return row[new], value[new]


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Size, digest, minwise tokens and sketches of every document's shingle set."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, high, words in word_blocks(batch.column(1), NOT_BLANK, lower=True):
                row, value = shingle_sets(words, size)
                rows = high - low
                n = np.bincount(row, minlength=rows)
                full = np.flatnonzero(n)
                digest, tokens = np.zeros((2, rows), np.uint64), np.zeros((rows, BITS), np.uint32)
                if len(full):
                    first = np.searchsorted(row, full)
                    digest[0, full] = np.add.reduceat(value, first)
                    digest[1, full] = np.add.reduceat(mix(value), first)
                    for i, multiplier in enumerate(_MULTIPLIERS):
                        tokens[full, i] = np.minimum.reduceat((value * multiplier) >> np.uint64(32), first)
                sketch = np.packbits((tokens & 1).astype(bool), axis=1).view(np.int64)
                bits = 64 * PARITY_WORDS
                flips = np.bincount(row * bits + (value % np.uint64(bits)).astype(np.int64), minlength=rows * bits)
                parity = np.packbits((flips & 1).astype(bool).reshape(rows, bits), axis=1).view(np.int64)
                offsets = np.arange(rows + 1, dtype=np.int32) * TOKENS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, rows), pa.array(n), *map(pa.array, digest.view(np.int64)),
                     *map(pa.array, np.ascontiguousarray(np.hstack([sketch, parity]).T)),
                     pa.ListArray.from_arrays(offsets, tokens[:, :TOKENS].view(np.int32).ravel())],
                    ["doc_id", "n_shingles", "digest1", "digest2", *SKETCHES, *PARITIES, "tokens"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = ", ".join(f"{name} long" for name in SKETCHES + PARITIES)
    return map_batches(source, run, f"doc_id long, n_shingles long, digest1 long, digest2 long, {sketches}, tokens array<int>")


def children(node: Column, tokens: Column) -> Column:
    """The nodes a document walks on to: one, or for every fourth node two."""
    first = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(TOKENS))
    other = F.pmod(first + 1 + F.pmod(F.xxhash64(node, F.lit(2)), F.lit(TOKENS - 1)), F.lit(TOKENS))
    step = lambda place: F.xxhash64(node, place, F.get(tokens, place.cast("int")))
    return F.when(F.pmod(F.xxhash64(node, F.lit(3)), F.lit(4)) == 0, F.array(step(first), step(other))).otherwise(F.array(step(first)))


def branch(members: DataFrame) -> DataFrame:
    return members.withColumn("node", F.explode(children(F.col("node"), F.col("tokens"))))


def enter(sets: DataFrame, trees: range) -> DataFrame:
    """The first nodes that every document walks to in these trees."""
    roots = F.explode(F.array(*[F.lit(tree).cast("long") for tree in trees]))
    return branch(sets.withColumn("node", roots))


def shared_nodes(members: DataFrame) -> DataFrame:
    """Walk one step on. Returns (node, doc_id, size) for the nodes with company."""
    members = branch(members).select("node", "doc_id")
    sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(sizes, "node"), "nodes")


def last_nodes(sets: DataFrame) -> DataFrame:
    """Walk the trees, branching large nodes again, to the nodes whose documents
    are to be compared: (node, doc_id, size)."""
    large, small = F.col("size") > SMALL_NODE, F.col("size") <= SMALL_NODE
    level = shared_nodes(enter(sets, range(TREES)))
    ends = []
    for depth in range(3, DEEPEST + 1):
        if level.where(large).isEmpty():
            break
        if depth == 3:
            crowded = sets.join(level.where(large).select("doc_id").distinct(), "doc_id", "left_semi")
            level = level.union(shared_nodes(enter(crowded, range(TREES, DEEP_TREES))))
        ends.append(level.where(small))
        # Each document is looked up once, however many large nodes it is in.
        nodes = level.where(large).groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
        level = shared_nodes(sets.join(nodes, "doc_id").withColumn("node", F.explode("nodes")))
    return reduce(DataFrame.union, ends, level)


def cells(nodes: DataFrame) -> DataFrame:
    """Deal the members of each node to cells of about two times ``SMALL_NODE``
    documents at most, so that any two members meet in one. Only nodes that are still
    large at the last depth need more than one."""
    parts = F.ceil(F.col("size") / SMALL_NODE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts)
    numbers = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)))
    return nodes.withColumn("cell", F.explode(numbers)).drop("node", "size")


def bits_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits sketches differ, one sketch per column."""
    return np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=0, dtype=np.int64)


def alike(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and parity sketches (rows of ``FACTS``) allow the similarity.

    Sets of n shingles together that differ in d have a similarity of
    (n - d) / (n + d), and the parity sketch gives a lower bound of d.
    """
    small, large = np.minimum(one[0], other[0]), np.maximum(one[0], other[0])
    apart = bits_apart(one[-PARITY_WORDS:], other[-PARITY_WORDS:])
    return (small * 100 >= large * percent) & (apart * (100 + percent) <= (small + large) * (100 - percent))


def similar_rows(cell: np.ndarray, group: np.ndarray, facts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare all rows of the same cell and different groups; rows are in order of
    cells. Yields (row, later row, differing sketch bits), each later row once at a time."""
    end = np.searchsorted(cell, cell, side="right")
    one, step = np.arange(len(cell)), 1
    while len(one := one[one + step < end[one]]):
        a = one[group[one] != group[one + step]]
        apart = bits_apart(facts[1:3, a], facts[1:3, a + step])
        a, apart = a[apart <= BITS_APART], apart[apart <= BITS_APART]
        good = alike(facts[:, a], facts[:, a + step], percent)
        yield a[good], a[good] + step, apart[good]
        step += 1


def compare(nodes: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b, apart) of documents that share a node, are in different groups
    and may be similar by their sketches; with ``closest`` only the best a for each b
    of a cell. ``nodes`` has node, doc_id, size and group."""

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        cell, doc_id, group, facts = rows[0], rows[1], rows[2], rows[3:]
        found = [np.empty((3, 0), np.int64)]
        best = np.full((2, len(cell)), BITS_APART + 1)
        for a, b, apart in similar_rows(cell, group, facts, percent):
            if closest:
                better = apart <= best[1, b]  # of equals the smallest id, which comes last
                best[:, b[better]] = a[better], apart[better]
            else:
                found.append(np.stack([doc_id[a], doc_id[b], apart]))
        if closest:
            b = np.flatnonzero(best[1] <= BITS_APART)
            found.append(np.stack([doc_id[best[0, b]], doc_id[b], best[1, b]]))
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["a", "b", "apart"])

    def run(batches: Batches) -> Batches:
        rest = np.empty((3 + len(FACTS), 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0  # the last cell may go on
            yield pairs(rows[:, :whole])
            rest = rows[:, whole:]
        yield pairs(rest)

    members = cells(nodes).join(sets.select("doc_id", *FACTS), "doc_id").select("cell", "doc_id", "group", *FACTS)
    dealt = members.repartition("cell").sortWithinPartitions("cell", "doc_id")
    return map_batches(dealt, run, "a long, b long, apart long")


def closest_partners(pairs: DataFrame) -> DataFrame:
    """For every b the a whose sketch differs least from its own."""
    return stored(pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b"), "pairs")


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            sides = [full_sets(batch.column(name), size) for name in ("text_a", "text_b")]
            for one, other in zip(*sides, strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(shared * 100 >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return map_batches(both.select("a", "b", "text_a", "text_b"), run, "a long, b long")


def full_sets(text: pa.Array, size: int):
    for low, high, words in word_blocks(text, NOT_BLANK, lower=True):
        row, value = shingle_sets(words, size)
        yield from np.split(value, np.searchsorted(row, np.arange(1, high - low)))


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Needs ``doc_id`` and ``text``. Two documents are linked if their sets of
    ``size``-word shingles (words between blanks, ASCII letters in lower case)
    have a Jaccard similarity of at least ``percent``, 80 or more; groups are the
    connected components. Returns doc_id, n_shingles and component_id, the
    smallest doc_id of the group, one row per input row. Null, empty and blank
    texts are linked with nothing; a null doc_id joins its group but cannot name
    one; other columns are left out.
    """
    if percent < 80:
        raise ValueError("the trees are laid out for a similarity of 0.8 or more")
    prints = stored(fingerprints(docs, size), "fingerprints")
    facts = ["doc_id", *FACTS, "tokens"]
    equal = prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest1", "digest2")
    sets = stored(equal.agg(F.min_by(F.struct(*facts), "doc_id").alias("one")).select("digest1", "digest2", "one.*"), "sets")
    nodes = last_nodes(sets.select(facts))
    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(confirm(pairs, texts_of(docs, pairs), size, percent), "links")

    # Most groups are whole after two rounds of closest partners, so few pairs are left for the last.
    near = closest_partners(compare(nodes.withColumn("group", F.col("doc_id")), sets, percent, closest=True))
    links = confirmed(near)
    groups = component_stars(links)
    again = closest_partners(compare(mixed_nodes(nodes, groups), sets, percent, closest=True))
    links = links.union(confirmed(again))
    groups = component_stars(links)

    rest = compare(mixed_nodes(nodes, groups), sets, percent, closest=False).select("a", "b").distinct()
    rest = stored(rest.join(near.union(again), ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        groups = component_stars(links.union(confirmed(rest)))

    named = sets.select("digest1", "digest2", F.col("doc_id").alias("vertex")).join(groups, "vertex", "left")
    named = named.select("digest1", "digest2", F.coalesce("component", "vertex").alias("component_id"))
    joined = prints.select("doc_id", "n_shingles", "digest1", "digest2").join(named, ["digest1", "digest2"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return joined.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in the pairs, whose ids are too many to broadcast."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return stored(docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi"), "texts")


def mixed_nodes(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes whose documents are still in different groups, with those groups."""
    inside = nodes.join(groups.toDF("doc_id", "group"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = inside.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return inside.join(mixed.select("node"), "node", "left_semi")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their four-word
    shingles, and whether it is the one to keep."""
    groups = group_near_duplicates(table(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
