"""Similarity join of documents on word n-grams by PartEnum signatures.

A document is the set of its n-grams. Sets are compared within bands of similar
size. In a band, sets that are similar enough differ in at most k elements. The
domain of n-grams is cut into k + 1 parts by hash, so such sets agree wholly in
one part at least: the hashes of a set's parts are its signatures, and similar
sets share one. Most pairs agree in a good third of their parts, so large sets sign
only as many as it takes to be sure. Agreeing on a part that is empty in both says
nothing; small sets with an empty part are therefore cut again by other hashes.

Equal sets count as one node. Nodes that share a signature meet in blocks of limited
size, where they are compared exactly, and only enough links to connect what belongs
together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.llm.storage import stored, with_row_key
from natalis.llm.text_arrays import U64, WHITE_SPACE, mix, slices, window_codes, word_codes

# Accepted chance that two similar sets share no signature.
MISS = 1e-9

# An n-gram is common when it occurs in this share of all documents, and in
# COMMON different ones at least. This steers how much is compared, never what is
# found. No more than (mean n-grams of a document) / COMMON_SHARE can be common.
COMMON_SHARE, COMMON = 4e-4, 8

# N-grams that a task holds at a time while it counts them.
HELD_SHINGLES = 1 << 21

# Nodes that are compared with as many others at a time.
BLOCK = 256


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram codes of each text; a shorter text is one n-gram."""
    codes, at = word_codes(texts, WHITE_SPACE)
    return [np.unique(window_codes(codes[a:b], min(width, b - a))) if b > a else codes[:0] for a, b in zip(at, at[1:])]


def set_node(shingles: np.ndarray) -> int:
    """Identifies a set; different sets share a node with a chance of about 2**-64."""
    return int(mix(np.array([shingles.sum(dtype=U64) ^ U64(shingles.size)]))[0].view(np.int64)) if shingles.size else 0


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Bands (number, largest size) in which a set of this size meets its partners.

    A band spans the square of the largest ratio that similar sets can have. A
    pair meets in the band of its larger set.
    """
    ratio = (100 / percent) ** 2
    own = int(np.log(size) / np.log(ratio) + 1e-9)
    top = int(np.log(size * 100 // percent) / np.log(ratio) + 1e-9)
    return [(b, int(ratio ** (b + 1)) + 1) for b in range(own, top + 1)]


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set; sets at least ``percent`` similar share one.

    Two sets differ no more without the ``common`` n-grams than with them, so
    these are left out, lest a passage that many documents share brings those
    together. A set that would lose too much is signed whole, and one near that
    limit both ways, so that partners on either side of it still meet.
    """
    own = shingles
    if common.size:
        own = shingles[common[np.minimum(np.searchsorted(common, shingles), common.size - 1)] != shingles]
    out = []
    for band, largest in bands(shingles.size, percent):
        parts = 2 * largest * (100 - percent) // (100 + percent) + 1
        if own.size >= parts:
            out += _cut(own, parts, band << 1)
        if own.size < 2 * parts:
            out += _cut(shingles, parts, band << 1 | 1)
    return np.concatenate(out)


def enough_parts(size: int, parts: int) -> int:
    """How many of its parts a set of this size has to sign.

    Similar sets differ in fewer elements than there are parts, so a part has none
    of them with a chance of 1 / e at least. The sets share at least size - parts
    elements, and half of size if both hold one element a part or more, so a part
    holds a shared one with a chance that follows from that. All parts need to
    agree in none of the signed ones for a pair to be missed.
    """
    shared = max(size / parts - 1, size / parts / 2)
    return int(np.ceil(np.log(MISS) / np.log1p(-np.exp(-1) * -np.expm1(-shared))))


def _cut(shingles: np.ndarray, parts: int, kind: int) -> list[np.ndarray]:
    """Signatures of the filled parts; small sets with an empty part are cut again by other hashes."""
    out = []
    enough = enough_parts(shingles.size, parts)
    for cut in range(-(-enough // parts)):
        place = (mix(shingles ^ U64(cut + 1)) % U64(parts)).astype(np.int64)
        if parts > enough:
            signed = place < enough
            shingles, place = shingles[signed], place[signed]
        order = np.argsort(place, kind="stable")
        place, first = np.unique(place[order], return_index=True)
        sums = np.add.reduceat(mix(shingles[order]), first) if first.size else shingles
        out.append(mix(sums ^ mix(place.astype(U64) + U64(kind << 40 | cut << 32))))
        if place.size == parts:
            break
    return out


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """N-grams that COMMON_SHARE of all documents have, and COMMON different ones at least.

    Every document is counted. Tasks sum up stretches of HELD_SHINGLES n-grams and
    send on those that occur twice or more in a stretch, which most do not: a
    count leaves out occurrences that are alone in theirs. Copies count once a stretch.
    """
    def repeated(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate([*sets.values(), np.zeros(0, U64)]), return_counts=True)
        return pd.DataFrame({"shingle": found[times > 1].view(np.int64), "times": times[times > 1]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                held.update((set_node(s), s) for s in shingle_sets(texts[part], width))
                if sum(s.size for s in held.values()) >= HELD_SHINGLES:
                    yield repeated(held)
                    held = {}
        yield repeated(held)

    least = max(COMMON, COMMON_SHARE * docs.count())
    rows = docs.select("text").mapInPandas(count, "shingle bigint, times bigint").groupBy("shingle").agg(
        F.sum("times").alias("times")).where(F.col("times") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(U64))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                sets = shingle_sets(texts[part], width)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(),
                                    "n_shingles": [s.size for s in sets], "node": [set_node(s) for s in sets]})
    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id bigint, n_shingles bigint, node bigint")


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    common = common_shingles(docs, width)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # equal sets of one task are signed once
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                found = []
                for s in shingle_sets(texts[part], width):
                    node = set_node(s)
                    if s.size and node not in seen:
                        seen.add(node)
                        found.append((node, signatures(s, percent, common)))
                if found:
                    yield pd.DataFrame({
                        "signature": np.concatenate([x for _, x in found]).view(np.int64),
                        "node": np.repeat([n for n, _ in found], [x.size for _, x in found])})
    return docs.select("text").mapInPandas(sign, "signature bigint, node bigint")


def link_matrix(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are at least ``percent`` similar."""
    shingles, number, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    # Only n-grams of two sets or more can be in an intersection.
    rank = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(left) + len(right)), [s.size for s in [*left, *right]])
    keep = times[number] > 1
    number, owner = rank[number[keep]], owner[keep]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    both = np.zeros((len(left), len(right)), np.float32)
    step = 4096
    for start in range(0, int(number[-1]) + 1 if number.size else 0, step):
        a, b = np.searchsorted(number, [start, start + step])
        has = np.zeros((len(left) + len(right), step), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        both += has[:len(left)] @ has[len(left):].T
    size = [np.array([s.size for s in x], np.float32) for x in (left, right)]
    return 100 * both >= percent * (size[0][:, None] + size[1] - both)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (left row, right row) that connect what all of ``linked`` connects."""
    free_left, free_right = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in range(linked.shape[0]):
        queue = [start] if free_left[start] else []
        free_left[start] = False
        while queue:
            a = queue.pop()
            for b in np.flatnonzero(linked[a] & free_right).tolist():
                free_right[b] = False
                yield a, b
                for c in np.flatnonzero(linked[:, b] & free_left).tolist():
                    free_left[c] = False
                    yield c, b
                    queue.append(c)


def _meetings(signed: DataFrame) -> DataFrame:
    """Which nodes are compared where: (place, i, j, node, block), with i and j the blocks that meet.

    A node's home is the largest group that shares one of its signatures. All nodes
    of a signature meet in one place, the largest home among theirs, so similar nodes
    meet in few places, and a place has only what shares a signature with its home.
    Places are cut into blocks of about BLOCK nodes.
    """
    group = Window.partitionBy("signature")
    shared = stored(signed.select("signature", "node", F.min("node").over(group).alias("low"), F.max("node").over(group).alias("high"),
                                  F.count("*").over(group).alias("size")).where("low <> high").select("signature", "node", "size").distinct())
    homes = shared.groupBy("node").agg(F.max(F.struct("size", "signature")).alias("home"))
    visits = stored(shared.select("signature", "node").join(homes, "node").select(
        F.max("home").over(group)["signature"].alias("place"), "node").distinct())
    sizes = visits.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return visits.join(sizes, "place").selectExpr("place", "node", "blocks", "pmod(xxhash64(node), blocks) as block").selectExpr(
        "place", "node", "block", "explode(sequence(0, blocks - 1)) as other").selectExpr(
        "place", "least(block, other) as i", "greatest(block, other) as j", "node", "block")


def _links(signed: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that share a signature."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets: list[np.ndarray] = []
        texts = rows["text"].tolist()
        for part in slices(texts):
            sets += shingle_sets(texts[part], width)
        node, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        left, right = np.flatnonzero(block == key[1]), np.flatnonzero(block == key[2])
        if not left.size or not right.size:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        linked = link_matrix([sets[i] for i in left], [sets[i] for i in right], percent)
        pairs = np.array(list(spanning_links(linked)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": node[left[pairs[:, 0]]], "b": node[right[pairs[:, 1]]]})

    meetings = stored(_meetings(signed))
    # Texts are found once for each node, then copied to where it is compared.
    compared = meetings.select("node").distinct().join(nodes, "node").select("node", "rep")
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(compared, "rep").select("node", "text")
    return meetings.join(texts, "node").groupBy("place", "i", "j").applyInPandas(compare, "a bigint, b bigint").where("a <> b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``width``-word n-grams (A-Z
    lower-cased, words cut at white space) have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the least doc_id reachable by links. Texts
    that are null or without words have no n-grams and stand alone.
    """
    sets = stored(_sets(docs, width))
    nodes = stored(sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles")))
    roots = connected_components(_links(_signed(docs, width, percent), docs, nodes, width, percent))
    labels = nodes.join(roots, "node", "left").selectExpr("node", "rep", "coalesce(root, node) as root")
    least = labels.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = stored(labels.join(least, "root").select("node", "component_id"))
    return sets.join(named, "node", "left").selectExpr(
        "doc_id", "n_shingles", "if(n_shingles > 0, component_id, doc_id) as component_id")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only one row of each group of similar ones: one of least doc_id.

    Rows are told apart by a key of their own, so doc_id may be repeated or null;
    a row with a doc_id goes before one without.
    """
    rows, key = with_row_key(docs)
    groups = stored(similar_documents(rows.select(F.col(key).alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("component")))
    several = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    ranked = groups.join(several, "component").join(rows.select(F.col(key).alias("row"), F.col("doc_id").alias("id")), "row")
    first = ranked.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row"))
    # Stored, so that Spark knows its size when it chooses how to join it.
    dropped = stored(ranked.select("row").join(first.select("row"), "row", "left_anti").withColumnRenamed("row", key))
    return rows.join(dropped, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
