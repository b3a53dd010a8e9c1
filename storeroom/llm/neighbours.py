"""Approximate nearest neighbours by inner product, from one small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard becomes a hierarchical navigable
small-world graph, stored as flat arrays of neighbours: layers thin out upwards, a search descends
from the sparse top layer and keeps a beam of the best candidates in the bottom one. Queries go to
all shards in blocks, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
LINKS = 16  # neighbours of a node in upper layers; twice as many in the bottom layer
BEAM = 96
STEP = 4  # candidates of the beam whose neighbours are read at once
NONE = -1


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` nodes found from the entry nodes for each query, best first.

    ``links`` holds a row of neighbours for each node; ``entry`` has a row of nodes for each query.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NONE] = True
    seen[rows, entry] = True
    ids, open_ = entry, np.ones(entry.shape, bool)
    scores = np.einsum("qnd,qd->qn", vectors[entry], queries)
    while True:
        order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        ids, scores, open_ = ids[rows, order], scores[rows, order], open_[rows, order]
        first = np.argsort(~open_, axis=1, kind="stable")[:, :STEP]
        live = open_[rows, first]
        if not live.any():
            return ids, scores
        open_[rows, first] = False
        near = np.where(live[:, :, None], links[ids[rows, first]], NONE).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
        near[seen[rows, near]] = NONE
        seen[rows, near] = True
        found = np.einsum("qnd,qd->qn", vectors[near], queries)
        ids = np.concatenate([ids, near], axis=1)
        scores = np.concatenate([scores, np.where(near == NONE, -np.inf, found)], axis=1)
        open_ = np.concatenate([open_, near != NONE], axis=1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours of each node out of candidates: near ones in many directions.

    A candidate that is closer to a chosen neighbour than to the node comes last.
    """
    rows = np.arange(len(nodes))[:, None]
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
    near[near == nodes[:, None]] = NONE
    scores = np.where(near == NONE, -np.inf, np.einsum("qnd,qd->qn", vectors[near], vectors[nodes]))
    order = np.argsort(-scores, axis=1, kind="stable")[:, :3 * most]
    near, scores = near[rows, order], scores[rows, order]
    found = vectors[near]
    between = np.matmul(found, found.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        hidden = (chosen[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(axis=1)
        chosen[:, i] = ~hidden & (near[:, i] != NONE)
    order = np.argsort(~chosen * 2 + (near == NONE), axis=1, kind="stable")[:, :most]
    out = np.full((len(nodes), most), NONE, np.int32)
    out[:, :order.shape[1]] = near[rows, order]
    return out


def _layer(vectors: np.ndarray, above: list[np.ndarray], members: np.ndarray,
           most: int) -> np.ndarray:
    """Neighbours of a layer's members, inserted in growing batches."""
    links = np.full((len(vectors), most), NONE, np.int32)
    done = 0
    while done < len(members):
        batch = members[done:done + max(64, min(done, 1024))]
        peers = batch[np.argsort(-vectors[batch] @ vectors[batch].T, axis=1)[:, :most + 1]]
        near = peers
        if done:
            entry = _descend(vectors, above, vectors[batch], members[0])
            near = np.concatenate(
                [peers, _beam(vectors, links, vectors[batch], entry, 2 * most)[0]], axis=1)
        links[batch] = _spread(vectors, batch, near, most)
        # Links back, for which a node's neighbours are chosen anew.
        source = np.repeat(batch, most)
        target = links[batch].ravel()
        source, target = source[target != NONE], target[target != NONE]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        back = np.full((len(nodes), 2 * most), NONE, np.int64)
        fits = place < 2 * most
        back[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        links[nodes] = _spread(vectors, nodes, np.concatenate([links[nodes], back], axis=1), most)
        done += len(batch)
    return links


def _descend(vectors: np.ndarray, above: list[np.ndarray], queries: np.ndarray,
             top: int) -> np.ndarray:
    entry = np.full((len(queries), 1), top, np.int64)
    for links in above:
        entry = _beam(vectors, links, queries, entry, 8)[0][:, :1]
    return entry


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, top layer first; a layer holds the first nodes."""
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    members = np.arange(len(vectors) - 1)
    sizes = [len(members)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        most = 2 * LINKS if size == len(members) else LINKS
        layers.append(_layer(vectors, layers, members[:size], most))
    return [links[:size] for links, size in zip(layers, reversed(sizes), strict=True)]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray,
                 width: int = BEAM) -> np.ndarray:
    """Nodes found for each query, best first; -1 where there are fewer."""
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    layers = [np.vstack([x, np.full((1, x.shape[1]), NONE, x.dtype)]) for x in layers]
    entry = _descend(vectors, layers[:-1], queries, 0)
    ids, scores = _beam(vectors, layers[-1], queries, entry, width)
    return np.where(np.isfinite(scores), ids, NONE)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of rows with an id and a finite vector other than zero, each once."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & good).distinct()


def index_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One graph per shard: dims, shard, shards, and its arrays as bytes.

    Equal vectors are one node that keeps its k + 1 smallest ids: no search for k neighbours can
    return more of them. Vectors are compared with those of their own length only.
    """
    places = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.withColumn("place", F.row_number().over(places)).where(F.col("place") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
             .checkpoint())
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        # Random, but the same graph whatever the order of arrival.
        order = np.lexsort(matrix.T)[np.random.RandomState(0).permutation(len(matrix))]
        matrix = np.ascontiguousarray(matrix[order])
        ids = [rows["ids"].iloc[i] for i in order]
        layers = build_graph(matrix)
        return pd.DataFrame([{
            "dims": key[0], "shard": key[1], "vectors": matrix.tobytes(),
            "ids": np.concatenate(ids).astype(np.int64).tobytes(),
            "sizes": np.array([len(i) for i in ids], np.int32).tobytes(),
            "layers": [x.astype(np.int32).tobytes() for x in layers]}])

    return (nodes.withColumns({"dims": F.size("embedding"), "shard": F.pmod(
                F.xxhash64("embedding"), F.lit(shards)).cast("int")})
            .groupBy("dims", "shard").applyInPandas(
                build, "dims int, shard int, vectors binary, ids binary, sizes binary,"
                       " layers array<binary>").checkpoint())


def search_vectors(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score.

    ``queries`` has vec_id and embedding. Nearness is the inner product in double precision, ties
    go to the smaller id, and a query's own id is left out. A query has fewer rows only if there
    are fewer vectors of its length.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shards = index.select("dims", "shard")
    asked = (queries.withColumns({"dims": F.size("embedding"), "block": F.pmod(
                 F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
             .join(F.broadcast(shards.groupBy("dims").agg(F.collect_list("shard").alias("all"))),
                   "dims").withColumn("shard", F.explode("all")).drop("all"))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asking: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if asking.empty or graph.empty:
            return pd.DataFrame({c: [] for c in columns})
        held = graph.iloc[0]
        matrix = np.frombuffer(held["vectors"], np.float32).reshape(-1, held["dims"])
        ids, sizes = np.frombuffer(held["ids"], np.int64), np.frombuffer(held["sizes"], np.int32)
        starts = np.cumsum(sizes) - sizes
        layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in held["layers"][:-1]]
        layers.append(np.frombuffer(held["layers"][-1], np.int32).reshape(-1, 2 * LINKS))
        wanted = np.stack(asking["embedding"].to_numpy())
        rows = []
        for at in range(0, len(wanted), 512):
            part = wanted[at:at + 512]
            found = search_graph(matrix, layers, part.astype(np.float32), max(BEAM, 2 * k))
            for query, vector, nodes in zip(asking["vec_id"].iloc[at:at + 512], part, found,
                                            strict=True):
                nodes = nodes[nodes != NONE]
                scores = matrix[nodes].astype(np.float64) @ vector.astype(np.float64)
                each = np.repeat(scores, sizes[nodes])
                names = np.concatenate([ids[starts[n]:starts[n] + sizes[n]] for n in nodes])
                each, names = each[names != query], names[names != query]
                best = np.lexsort((names, -each))[:k]
                rows.append(pd.DataFrame({"query_id": query, "vec_id": names[best],
                                          "score": each[best]}))
        return pd.concat(rows)

    keys = ["dims", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
