"""Near-duplicate documents: a Jaccard join on word shingles with adaptive multi-match prefixes.

Two sets with a similarity of at least s share at least s * n of the n shingles of either.  So, in any fixed order of
all shingles, the first (1 - s) * n + m shingles of both hold m common ones, for every m up to s * n.  A larger m means
longer prefixes to read but fewer pairs to verify.  The join uses this three times:

1. Every document gives the prefix for a share of its size as m.  Documents that match too few shingles have no partner.
2. Those left must match s * n of all their shingles.  In the order of how few documents have them, the prefixes for
   m = 1 tie documents to families; no link leaves a family.
3. Within a family, each document lengthens its prefix to the m that it expects to cost least, given how many documents
   have its shingles.  Pairs that share as many prefix shingles as the smaller m of the two are verified on whole sets.

Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.wordhash import blocks, gram_hashes, mix, parts, returns_memory, span_hashes, word_hashes
from tidemark.session import ship_package, stage_table

MATCHED_SHARE = 0.1  # of a document's size, required as common shingles in the first prefix
BLOCK_SHINGLES = 2_000_000  # of a family that are compared in one task


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a text of fewer words is one shingle, without words none."""
    for first_row, end_row, data, offsets in blocks(texts):
        words, first = word_hashes(data, offsets, fold_case=True)
        grams = gram_hashes(words, size)
        for start, end in zip(first[:-1], first[1:], strict=True):
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            else:
                yield span_hashes(words[start:end], np.zeros(1, int), np.full(1, end - start)) if end > start else words[:0]


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    return (int(np.add.reduce(mix(shingles)).view(np.int64)),
            int(np.add.reduce(mix(shingles ^ np.uint64(0x5DEECE66D))).view(np.int64)))


def _arrays(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate(lists).view(np.int64) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _read_sets(rows: DataFrame, size: int, percent: int | None) -> DataFrame:
    """Add each text's set: n, key1, key2 and shingles, either all of them or the first prefix for ``percent``."""
    others = [c for c in rows.columns if c != "text"]

    @returns_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            sets = list(shingle_sets(part.column("text"), size))
            keys = [_set_key(s) for s in sets]
            kept = sets if percent is None else [
                s[:len(s) - -(-percent * len(s) // 100) + 1 + int(MATCHED_SHARE * len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, others), pa.array(map(len, sets), pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
                 pa.array([k[1] for k in keys], pa.int64()), _arrays(kept)],
                [*others, "n", "key1", "key2", "shingles"])

    long = T.LongType()
    return rows.mapInArrow(read, T.StructType([
        *(rows.schema[c] for c in others), T.StructField("n", long), T.StructField("key1", long),
        T.StructField("key2", long), T.StructField("shingles", T.ArrayType(long))]))


def _flat(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``begins``, one span after the other."""
    skipped = np.cumsum(lengths) - lengths
    return np.repeat(begins - skipped, lengths) + np.arange(lengths.sum())


def matches_by_cost(costs: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """How many common prefix shingles each set asks of a partner: the power of two with the least expected work.

    ``costs`` holds, for each shingle of each set in the order of prefixes, how many other sets have it.  A prefix reads
    so many entries; at most that number divided by the required matches are candidates, each verified on a whole set.
    """
    sizes = np.diff(starts)
    required = -(-percent * sizes // 100)
    read = np.concatenate([[0], np.cumsum(costs)])
    best, least = np.ones(len(sizes), np.int64), np.full(len(sizes), np.inf)
    matches = 1
    while matches <= required.max(initial=0):
        possible = matches <= required
        ends = np.where(possible, starts[:-1] + sizes - required + matches, starts[:-1])
        entries = read[ends] - read[starts[:-1]]
        work = np.where(possible, entries + entries / matches * sizes, np.inf)
        best, least = np.where(work < least, matches, best), np.minimum(work, least)
        matches *= 2
    return best


class PrefixIndex:
    """The sets of one group, found by the shingles of their prefixes, rarest first."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        owners = np.repeat(np.arange(len(sizes)), sizes)
        _, tokens, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.tokens = rank[tokens]
        self.tokens = self.tokens[np.lexsort((self.tokens, owners))]
        having = np.sort(counts)[self.tokens]
        self.commonness = np.bincount(owners, weights=having, minlength=len(sizes)) / sizes
        self.matches = matches_by_cost(having - 1, self.starts, percent)
        self.lengths = sizes - -(-percent * sizes // 100) + self.matches
        prefixes = _flat(self.starts[:-1], self.lengths)
        by_token = np.argsort(self.tokens[prefixes], kind="stable")
        self.entries = owners[prefixes][by_token]
        self.entry_counts = np.bincount(self.tokens[prefixes], minlength=len(counts))
        self.entry_starts = np.cumsum(self.entry_counts) - self.entry_counts
        self.marked = np.zeros(len(counts), bool)

    def partners(self, doc: int) -> np.ndarray:
        """All sets that link with this one, itself included."""
        start = self.starts[doc]
        prefix = self.tokens[start:start + self.lengths[doc]]
        entries = self.entries[_flat(self.entry_starts[prefix], self.entry_counts[prefix])]
        shared = np.bincount(entries, minlength=len(self.sizes))
        found = np.flatnonzero(shared >= np.minimum(self.matches, self.matches[doc]))
        own, sizes = self.tokens[start:self.starts[doc + 1]], self.sizes[found]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.tokens[_flat(self.starts[found], sizes)]],
                                 np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[own] = False
        return found[100 * common >= self.percent * (sizes + len(own) - common)]


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links that tie together all documents of a group that are connected in it; not every link within a cluster.

    One central document is compared with all others.  A link between its cluster and the rest has an end in the rest,
    so only documents outside the cluster are compared with all others after that.
    """
    nodes = table["node"].to_numpy()
    lists = table["shingles"].combine_chunks()
    index = PrefixIndex(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), percent)
    central = int(np.argmax(index.commonness))
    cluster = index.partners(central)
    rest = np.setdiff1d(np.arange(len(nodes)), cluster)
    found = [(nodes[central], nodes[other]) for other in cluster]
    found += [(nodes[doc], nodes[other]) for doc in rest for other in _one_each(index.partners(doc), cluster, doc)]
    found = [(int(a), int(b)) for a, b in found if a != b]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _one_each(partners: np.ndarray, cluster: np.ndarray, doc: int) -> np.ndarray:
    """One partner in the cluster is enough to join it; of the others, those that come later report the link."""
    inside = np.isin(partners, cluster)
    return np.concatenate([partners[inside][:1], partners[~inside & (partners < doc)]])


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows of (node, token) whose token stands in several documents, with their number df.

    The counts are stored first, so that Spark can split the join at tokens that very many documents have.  Merging suits
    counts of any size.
    """
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return tokens.join(stage_table(counts, "shared-shingles").hint("merge"), "token")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Return id, n_shingles and component_id (the smallest id reachable over links) for every row.

    Two documents link if their shingle sets have at least ``percent`` % of their union in common.  Words are runs of
    anything but ASCII white space, with A-Z in lower case.  A document of fewer words than a shingle has one shingle;
    null and blank texts have none and link with nothing.  Rows without an id link as others do, but give no name to a
    component.  Repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    read = stage_table(_read_sets(rows, shingle_words, percent).withColumn("row", F.monotonically_increasing_id()),
                       "shingle-prefixes")
    classes = stage_table(read.where("n > 0").groupBy("key1", "key2").agg(
        F.min("row").alias("node"), F.min("id").alias("least_id")), "shingle-classes")

    # 1. The first prefix of one document of each class.
    first = read.join(broadcast_if_small(classes.select(F.col("node").alias("row"))), "row", "left_semi")
    tokens = first.select(F.col("row").alias("node"), F.explode("shingles").alias("token"))
    matches = _shared(tokens).groupBy("node").agg(F.count("*").alias("matches"))
    needed = 1 + F.floor(F.lit(MATCHED_SHARE * percent / 100 - 1e-9) * F.col("n"))
    alive = stage_table(first.select(F.col("row").alias("node"), "id", "n", "key1", "key2").join(matches, "node")
                        .where(F.col("matches") >= needed)
                        .select("node", F.col("id").alias("own_id"), F.col("key1").alias("own1"),
                                F.col("key2").alias("own2")), "shingle-candidates")

    # 2. Whole sets of those left.
    near = rows.join(broadcast_if_small(alive, 64), F.col("id").eqNullSafe(F.col("own_id"))).drop("id", "own_id")
    sets = stage_table(_read_sets(near, shingle_words, None).where("key1 = own1 and key2 = own2")
                       .select("node", "n", "shingles"), "shingle-sets")
    tokens = sets.select("node", F.explode("shingles").alias("token"))
    matched = _shared(tokens)
    required = F.ceil(F.col("n") * percent / 100 - 1e-9)
    enough = matched.groupBy("node").agg(F.count("*").alias("matches")).join(
        sets.select("node", "n"), "node").where(F.col("matches") >= required)

    # Rarest shingles first; those of one document alone come before all others and tie it to nothing.
    place = F.row_number().over(Window.partitionBy("node").orderBy("df", "token"))
    ties = matched.join(enough.select("node", (F.col("matches") - required + 1).alias("length")), "node") \
        .withColumn("place", place).where("place <= length").select("node", "token")
    ties = stage_table(ties, "shingle-ties")
    first_of = stage_table(ties.groupBy("token").agg(F.min("node").alias("b")), "shingle-first")
    edges = ties.join(first_of, "token").select(F.col("node").alias("a"), "b")
    families = connected_components(edges)

    # 3. Links within families; those that are too large for a task are compared block by block.
    members = stage_table(sets.select("node", "n", "shingles").join(families, "node"), "shingle-families")
    blocks_of = stage_table(members.groupBy("root").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")), "family-blocks")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    groups = members.join(blocks_of, "root").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = groups.select("root", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "node", "shingles")
    links = groups.groupBy("root", "i", "j").applyInArrow(lambda table: _links(table, percent), "a long, b long")

    found = connected_components(links)
    names = found.join(classes.select("node", "least_id"), "node")
    names = names.join(names.groupBy("root").agg(F.min("least_id").alias("component")), "root").select("node", "component")
    named = classes.join(names, "node", "left").select(
        "key1", "key2", F.coalesce("component", "least_id").alias("component"))
    return read.select("id", "n", F.when(F.col("n") > 0, F.col("key1")).alias("key1"), "key2").join(
        broadcast_if_small(stage_table(named, "shingle-components"), 40), ["key1", "key2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
