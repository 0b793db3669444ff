"""Near-duplicate vectors found by searching robust-pruned flat graphs.

Vectors are compared only if their labels are equal. Each goes to the shard of its nearest centre and is looked up there and in every
shard that a vector within reach could have gone to. Shards that hold more than ``BLOCK`` vectors are cut into blocks, and
each block of queries meets each block of the shard in a task of its own, so no task grows with a shard.

Within a block, overlapping clusters each link their members by robust pruning: a vector keeps its nearest neighbour and
drops those that are closer to a neighbour kept. The clusters' lists are united into one flat graph. A query starts at the
nearest cluster medoids, walks greedily towards itself, and then spreads through everything in range. Every block audits its recall on
some queries against all its vectors, and starts from more medoids until the target is met; a block that misses it even from all
medoids is compared exactly. Links are decided by cosine in double precision.

Equal vectors have equal distances to everything, so pruning would make them all point to the same few and lose the rest. The
graph therefore holds each distinct vector once, and what is found counts for all its copies.

Centres are fitted on a bounded sample (``SAMPLE`` vectors); all vectors are indexed. Vectors that are null or zero, or hold
null or non-finite numbers, and vectors without a label link with nothing. Vectors of different length are never
compared. Of rows that repeat an id, only the one with the least label and vector is compared; each gets its result.

Of two near vectors, the one farther from its own centre is always looked up where the other is indexed. It alone reports the pair, which
counts for both, so links are counted once and from both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.graph import components, groups, linked_to_least
from chairside.llm.storage import written

COSINE = 0.98
SAMPLE = 20_000
SHARD = 4000
MAX_CENTRES = 1024
BLOCK = 2000
CLUSTER = 200
DEGREE = 16
ALPHA = 1.2
RECALL = 0.99
AUDITED = 32
QUERIES_AT_ONCE = 128


def centres(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` unit centres of unit vectors (spherical k-means); the same input gives the same centres."""
    found = vectors[np.random.default_rng(3).choice(len(vectors), k, replace=False)]
    for _ in range(rounds if k > 1 else 0):
        nearest = (vectors @ found.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        present, begin = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], begin)
        found[present] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return found


class FlatGraph:
    """A graph over unit vectors in which each is linked to few others, near ones and such in all directions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        k = -(-len(vectors) // CLUSTER)
        near = np.argsort(-(vectors @ centres(vectors, k).T), axis=1, kind="stable")[:, :2]
        self.links = np.repeat(np.arange(len(vectors))[:, None], near.shape[1] * DEGREE, axis=1)
        medoids = []
        for c in range(k):
            members = np.flatnonzero((near == c).any(1))
            if len(members):
                alike = vectors[members] @ vectors[members].T
                medoids.append(members[alike.sum(1).argmax()])
                first = np.where(near[members, 0] == c, 0, near.shape[1] - 1)
                self.links[members[:, None], first[:, None] * DEGREE + np.arange(DEGREE)] = members[_pruned(alike)]
        self.medoids = np.array(medoids)
        # Links lead back too: a vector that others link to must be reachable from what it links to.
        source, target = np.repeat(np.arange(len(vectors)), self.links.shape[1]), self.links.ravel()
        source, target = source[source != target], target[source != target]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.repeat(np.arange(len(vectors))[:, None], 2 * DEGREE, axis=1)
        fits = place < back.shape[1]
        back[target[fits], place[fits]] = source[fits]
        self.links = np.hstack([self.links, back])

    def in_range(self, queries: np.ndarray, cosine: float, starts: int | None) -> np.ndarray:
        """Which vectors the search finds at ``cosine`` or above, for each query; without ``starts`` all are compared."""
        if starts is None:
            return queries @ self.vectors.T >= cosine
        n = len(queries)
        order = np.argsort(-(queries @ self.vectors[self.medoids].T), axis=1)[:, :starts]
        at = self.medoids[order].ravel()
        who = np.repeat(np.arange(n), order.shape[1])
        best = (queries[who] * self.vectors[at]).sum(1)
        moving = np.arange(len(at))
        while len(moving):
            around = self.links[at[moving]]
            alike = np.einsum("qd,qrd->qr", queries[who[moving]], self.vectors[around])
            step = alike.argmax(1)
            gain = alike[np.arange(len(moving)), step]
            closer = gain > best[moving]
            at[moving[closer]] = around[closer, step[closer]]
            best[moving[closer]] = gain[closer]
            moving = moving[closer]
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        found = np.zeros_like(seen)
        seen[who, at] = True
        q, v = np.nonzero(seen)
        while len(q):
            alike = np.concatenate([(queries[q[a:a + 50_000]] * self.vectors[v[a:a + 50_000]]).sum(1) for a in range(0, len(q), 50_000)])
            found[q[alike >= cosine], v[alike >= cosine]] = True
            spread = alike >= 2 * cosine - 1  # somewhat beyond the range, to cross small gaps
            fresh = np.zeros_like(seen)
            fresh[q[spread][:, None], self.links[v[spread]]] = True
            fresh &= ~seen
            seen |= fresh
            q, v = np.nonzero(fresh)
        return found

    def starts_for(self, queries: np.ndarray, cosine: float) -> int | None:
        """How many medoids to start from so that audited queries find ``RECALL`` of what is there; None if all are too few."""
        some = queries[:: max(1, len(queries) // AUDITED)]
        there = some @ self.vectors.T >= cosine
        starts = 2
        while (self.in_range(some, cosine, starts) & there).sum() < RECALL * there.sum():
            if starts >= len(self.medoids):
                return None
            starts *= 2
        return starts


def _pruned(alike: np.ndarray) -> np.ndarray:
    """Robust pruning of all members of a cluster at once: ``DEGREE`` members for each, itself where none is left."""
    distance = np.sqrt(np.maximum(2 - 2 * alike, 0))
    own = np.arange(len(alike))
    left = distance.copy()
    left[own, own] = np.inf
    out = np.repeat(own[:, None], DEGREE, axis=1)
    for r in range(DEGREE):
        pick = left.argmin(1)
        some = np.isfinite(left[own, pick])
        if not some.any():
            break
        out[some, r] = pick[some]
        left[own, pick] = np.inf
        left[ALPHA * distance[pick] <= distance] = np.inf
    return out


def _distinct(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct vector, and for every vector which of them it equals."""
    whole = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, first, which = np.unique(whole, return_index=True, return_inverse=True)
    return first, which


def _unit(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(spark: SparkSession, embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable by links,
    itself included) and ``kept`` (it is that vector)."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    usable = written(usable.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("least")).select("vec_id", "least.*")
                     .withColumn("family", F.xxhash64("label", F.size("v"))), "usable-vectors")

    sizes = usable.groupBy(F.size("v").alias("n"), "family").count().groupBy("n").agg(F.sum("count").alias("all"), F.max("count").alias("most")).collect()
    middle = {}
    for s in sizes:
        share = min(1.0, SAMPLE / len(sizes) / s["all"])
        some = usable.where((F.size("v") == s["n"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20))).select("v").toArrow()
        if some.num_rows:
            middle[s["n"]] = centres(_unit(some["v"]), min(-(-s["most"] // SHARD), MAX_CENTRES, some.num_rows))
    shared = spark.sparkContext.broadcast(middle)
    reach = np.arccos(cosine) + 1e-6

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per vector and shard where it is looked up, ``home`` where it is indexed."""
        for batch in batches:
            length = batch.column("v").value_lengths().to_numpy()
            for n in np.unique(length):
                part = batch.filter(pa.array(length == n))
                angle = np.arccos(np.clip(_unit(part.column("v")) @ shared.value[n].T, -1, 1)) if n in shared.value else np.zeros((part.num_rows, 1))
                row, shard = np.nonzero(angle <= angle.min(1, keepdims=True) + reach)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([taken.column("vec_id"), taken.column("family"), taken.column("v"), pa.array(shard),
                                                  pa.array(angle.argmin(1)[row] == shard), pa.array(angle.min(1)[row])], ["vec_id", "family", "v", "shard", "home", "away"])

    dealt = written(usable.select("vec_id", "family", "v").mapInArrow(deal, "vec_id long, family long, v array<double>, shard long, home boolean, away double"), "vectors")
    blocks = dealt.groupBy("family", "shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = dealt.join(blocks, ["family", "shard"]).withColumn("own", own).select("*", other)
    task = lambda query: F.xxhash64("family", "shard", *(("own", "other") if query else ("other", "own"))).alias("task")
    met = (placed.select(task(True), "vec_id", "v", "away", F.lit(True).alias("query"))
           .union(placed.where("home").select(task(False), "vec_id", "v", "away", F.lit(False))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            query = group["query"].to_numpy()
            ids, vectors = group["vec_id"].to_numpy(), _unit(group["v"])
            there, asked = ids[~query], ids[query]
            away = group["away"].to_numpy()
            away_there, away_asked = away[~query], away[query]
            if not len(there) or not len(asked):
                continue
            first, which = _distinct(vectors[~query])
            graph = FlatGraph(vectors[~query][first])
            starts = graph.starts_for(vectors[query], cosine)
            nodes = np.unique(ids)
            links = np.zeros((len(nodes), len(nodes)), dtype=bool)
            counts = np.zeros(len(nodes), dtype=np.int64)
            for a in range(0, len(asked), QUERIES_AT_ONCE):
                q, v = np.nonzero(graph.in_range(vectors[query][a:a + QUERIES_AT_ONCE], cosine, starts)[:, which])
                q = a + q
                reports = (away_asked[q] > away_there[v]) | ((away_asked[q] == away_there[v]) & (asked[q] > there[v]))
                q, v = np.searchsorted(nodes, asked[q[reports]]), np.searchsorted(nodes, there[v[reports]])
                links[q, v] = links[v, q] = True
                counts += np.bincount(q, minlength=len(nodes)) + np.bincount(v, minlength=len(nodes))
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(counts[some]), pa.nulls(len(some), pa.int64())], ["vec_id", "n", "root"])
            members, roots = linked_to_least(nodes, lambda i: links[i])
            yield pa.RecordBatch.from_arrays([pa.array(members), pa.nulls(len(members), pa.int64()), pa.array(roots)], ["vec_id", "n", "root"])

    found = written(met.repartition("task").sortWithinPartitions("task").mapInArrow(search, "vec_id long, n long, root long"), "vector-links")
    counts = found.where("n is not null").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    reached = components(found.where("root is not null").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of a data folder."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
