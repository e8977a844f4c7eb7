"""Groups of near-duplicate texts by ProbMinHash.

Texts are compared by their runs of five words, weighted by how often a run
occurs.  Every run sends arrivals of a Poisson process, with its weight as rate,
to random slots of the text's signature; the earliest arrival in a slot wins.
Two texts agree in a slot with the probability Jaccard similarity of their runs.
Texts that agree in a band of slots are compared exactly.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.components import components
from streamflat.llm.tables import keep, read_corpus

RUN = 5  # words
SIMILAR = 0.8
BANDS, ROWS = 20, 4  # misses a pair of similarity 0.8 once in 38,000 times
SLOTS = BANDS * ROWS
LEAST_AGREEING = 48  # slots; texts of similarity 0.8 agree in 64 on average, and in fewer than 48 once in 20,000 times
FILTER_BITS = 1 << 26
BLOCK_TEXTS, BLOCK_RUNS = 1_000, 80_000  # compared at a time

WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").lower().encode("utf-8", "surrogatepass"))


def _mix(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of a text's runs of words; one run if it is shorter.
    Weights grow with the logarithm of the count, so that repeats count, but
    don't drown the rest."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    length = min(RUN, len(words))
    total = np.zeros(len(words) - length + 1 if words else 0, np.uint64)
    for i in range(length):
        total = _mix(total + hashes[i:i + len(total)] + np.uint64(i + 1))
    found, counts = np.unique(total, return_counts=True)
    return found, 1 + np.log(counts)


def signature(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The run that arrives first in each slot.  A run stops sending arrivals once
    its last came after the first arrivals of all slots.  Arrivals are drawn up to
    a horizon that almost always fills all slots, and again up to a later one if not."""
    horizon = 8 * SLOTS / weights.sum()
    while True:
        times, winners = np.full(SLOTS, np.inf), np.zeros(SLOTS, np.uint64)
        live, rates, reached, turn = hashes, weights, np.zeros(len(hashes)), 0
        several = int(horizon + 2 * horizon**0.5) + 1
        while len(live):
            random = _mix(live[:, None] + _mix(np.arange(turn + 1, turn + several + 1, dtype=np.uint64)))
            waits = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rates[:, None]
            arrivals = reached[:, None] + np.cumsum(waits, axis=1)
            near = np.flatnonzero(arrivals < horizon)
            at, drawn, run = arrivals.ravel()[near], random.ravel()[near], live[near // several]
            slot = (((drawn & np.uint64(0x7FF)) * np.uint64(SLOTS)) >> np.uint64(11)).astype(np.int64)
            order = np.argsort(-at, kind="stable")  # the earliest is written last
            order = order[at[order] < times[slot[order]]]
            times[slot[order]], winners[slot[order]] = at[order], run[order]
            going = np.flatnonzero(arrivals[:, -1] < min(horizon, times.max()))
            live, rates, reached = live[going], rates[going], arrivals[going, -1]
            turn += several
        if times.max() < np.inf:
            return winners
        horizon *= 2


def bands(winners: np.ndarray) -> list[int]:
    """A hash of each band of a signature."""
    rows = winners.reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        total = _mix(total + rows[:, i])
    return total.view(np.int64).tolist()


@lru_cache(maxsize=16)
def _runs_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    return runs(words_of(text))


def similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity of the weighted runs of two texts.

    A shared run adds 1 / sum over all runs of the larger of their weights in
    either text, each relative to the shared run's.  That depends only on the
    shared run's two weights, of which there are few.
    """
    (runs_a, weights_a), (runs_b, weights_b) = _runs_of(a), _runs_of(b)
    every = np.union1d(runs_a, runs_b)
    both = np.zeros((2, len(every)))
    both[0, np.searchsorted(every, runs_a)] = weights_a
    both[1, np.searchsorted(every, runs_b)] = weights_b
    shared, counts = np.unique(both[:, both.all(axis=0)], axis=1, return_counts=True)
    return float(sum(count / np.maximum(both[0] / x, both[1] / y).sum() for (x, y), count in zip(shared.T, counts)))


def sketches(docs: DataFrame) -> DataFrame:
    """`doc_id`, `copy` (equal for texts of the same words), `bands`, `slots`, a byte
    of every slot, and `size`, the number of different runs.  All but the id are
    null for texts without words."""
    @F.pandas_udf("copy binary, bands array<long>, slots binary, size long")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in map(words_of, texts):
            if not words:
                rows.append((None, None, None, None))
                continue
            hashes, weights = runs(words)
            winners = signature(hashes, weights)
            rows.append((blake2b(b" ".join(words), digest_size=16).digest(), bands(winners), winners.astype(np.uint8).tobytes(), len(hashes)))
        return pd.DataFrame(rows, columns=["copy", "bands", "slots", "size"]).astype({"size": "Int64"})

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def perhaps_among(ids: DataFrame, column: str = "doc_id") -> Column:
    """Whether a row's id may be one of `ids` (one column of them): always if it is,
    and seldom if not, as long as FILTER_BITS are many more than the ids.  Only a
    bitmap of fixed size travels, so rows can be left out before a shuffle."""
    place = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(FILTER_BITS))
    words = ids.select(place.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("bits"))
    found = words.toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[found["word"]] = found["bits"]
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def among(places: pd.Series) -> pd.Series:
        bits = places.to_numpy()
        return pd.Series((shared.value[bits >> 5] >> (bits & 31).astype(np.uint32)) & 1 == 1)

    return among(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def verified(pairs: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs `a`, `b` whose texts are at least SIMILAR.  Pairs whose
    signatures agree in too few slots are left out before their texts are read."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(slots), np.uint8).reshape(-1, SLOTS) for slots in (a, b))
        return pd.Series((a == b).sum(axis=1) >= LEAST_AGREEING)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) >= SIMILAR for x, y in zip(a, b)], dtype=bool)

    def beside(rows: DataFrame, values: DataFrame) -> DataFrame:
        return rows.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")

    likely = keep(beside(pairs, sketched.select("doc_id", "slots")).where(close("of_a", "of_b")).select("a", "b"), "likely")
    return keep(beside(likely, docs.select("doc_id", "text")).where(alike("of_a", "of_b")).select("a", "b"), "links")


def most_alike(*blocks: list) -> list[tuple[int, int]]:
    """Pairs of texts from two blocks, of different groups, that may be SIMILAR.

    Let a and b be the weights of two texts' runs, at least 1 each.  Their
    similarity is at most the sum of max(a, b) over shared runs relative to that
    over all runs, and max(a, b) at most a + b - 1.  The sums of a, of b and of 1
    over shared runs are products of matrices, which serve all pairs at once.
    """
    ids, groups = ([np.array([text[name] for text in block], np.int64) for block in blocks] for name in ("doc_id", "group"))
    hashes = [np.frombuffer(b"".join(text["runs"] for text in block), np.uint64) for block in blocks]
    weights = [np.frombuffer(b"".join(text["weights"] for text in block), np.float32) for block in blocks]
    owners = [np.repeat(np.arange(len(block)), [len(text["runs"]) // 8 for text in block]) for block in blocks]
    totals = [np.bincount(owner, weight, len(block)) for owner, weight, block in zip(owners, weights, blocks)]
    every, shared = np.intersect1d(*hashes), np.zeros((3, len(ids[0]), len(ids[1])), np.float32)
    for i in range(0, len(every), 4096):
        some, sides = every[i:i + 4096], []
        for found, weight, owner, block in zip(hashes, weights, owners, blocks):
            at = np.minimum(np.searchsorted(some, found), len(some) - 1)
            known = some[at] == found
            side = np.zeros((len(block), len(some)), np.float32)
            side[owner[known], at[known]] = weight[known]
            sides += [side, (side > 0).astype(np.float32)]
        shared += sides[0] @ sides[3].T, sides[1] @ sides[2].T, sides[1] @ sides[3].T
    bound = (shared[0] + shared[1] - shared[2]) / (totals[0][:, None] + totals[1] - shared[2])
    first, second = np.nonzero((groups[0][:, None] != groups[1]) & (bound >= SIMILAR - 1e-4))
    return [(max(pair), min(pair)) for pair in zip(ids[0][first].tolist(), ids[1][second].tolist())]


def pairs_apart(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of texts that share a leader, but no group, and may be SIMILAR.

    `members` holds `leader`, `doc_id`, `group`, `size` and `apart`, whether the
    text is in another group than its leader.  Texts of a leader are dealt into
    blocks of bounded size, and every block of texts apart is compared with all
    blocks of the leader, so that rows and tasks stay few for large groups.
    """
    @F.pandas_udf("runs binary, weights binary")
    def vector(texts: pd.Series) -> pd.DataFrame:
        found = (runs(words_of(text)) for text in texts)
        return pd.DataFrame([(hashes.tobytes(), weights.astype(np.float32).tobytes()) for hashes, weights in found], columns=["runs", "weights"])

    compare = F.udf(most_alike, "array<struct<a: long, b: long>>", useArrow=False)
    totals = members.groupBy("leader", "apart").agg(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_RUNS).alias("blocks"))
    dealt = (members.join(totals, ["leader", "apart"])
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil("blocks"))).drop("blocks"))
    texts = dealt.join(docs.select("doc_id", "text"), "doc_id").withColumn("v", vector("text"))
    blocks = keep(texts.groupBy("leader", "apart", "block")
                  .agg(F.collect_list(F.struct("doc_id", "group", "v.runs", "v.weights")).alias("texts")), "blocks")
    names = blocks.select("leader", "apart", "block")
    meet = (names.where("apart").drop("apart").withColumnRenamed("block", "first").join(names, "leader")
            .where("NOT apart OR first <= block"))
    firsts = blocks.where("apart").select("leader", F.col("block").alias("first"), F.col("texts").alias("others"))
    both = meet.join(blocks, ["leader", "apart", "block"]).join(firsts, ["leader", "first"])
    return both.select(F.explode(compare("others", "texts")).alias("pair")).select("pair.*").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """`doc_id` and `group_id`, the least id of the document's group.

    Groups are connected by links between texts of at least SIMILAR.  Texts of
    the same words are joined first and go on as one.  In every band each text
    is then compared with the leader of its bucket, the one that shares bands with
    most texts: in a large group of copies that is the text they come from.
    Texts in other groups than their leader are compared with all its other texts,
    in blocks.  Texts without words are groups of their own.
    `doc_id` should be unique; rows that repeat one are treated alike, and rows
    without one are left out.  `numbered` gives such rows ids of their own.
    """
    docs = docs.where("doc_id IS NOT NULL")
    sketched = keep(sketches(docs), "sketches")
    copies = keep(sketched.where("copy IS NOT NULL").groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "copies")
    distinct = keep(sketched.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct")
    placed = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keep(placed.join(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
    central = shared.join(shared.groupBy("doc_id").agg(F.struct(F.sum("n"), -F.col("doc_id")).alias("rank")), "doc_id")
    leaders = central.groupBy("bucket").agg(F.max_by("doc_id", "rank").alias("leader"))
    led = keep(shared.join(leaders, "bucket").where("doc_id != leader").select("leader", "doc_id").distinct(), "led")
    # Only these texts are compared: one pass gathers them, and later joins don't shuffle the corpus.
    compared = led.select("doc_id").union(led.select("leader")).distinct()
    compared = keep(compared, "compared-ids")
    docs = keep(docs.select("doc_id", "text").where(perhaps_among(compared)).join(compared, "doc_id", "left_semi"), "compared")
    links = verified(led.select(F.greatest("leader", "doc_id").alias("a"), F.least("leader", "doc_id").alias("b")).distinct(), distinct, docs)
    found = components(links)

    members = (led.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("group", F.coalesce("component", "doc_id")).drop("component")
               .join(found.withColumnRenamed("node", "leader"), "leader", "left")
               .withColumn("apart", F.col("group") != F.coalesce("component", "leader")).drop("component"))
    open_ = members.groupBy("leader").agg(F.count("*").alias("n"), F.max("apart").alias("any")).where("any AND n > 1").select("leader")
    members = keep(members.join(open_, "leader").join(distinct.select("doc_id", "size"), "doc_id"), "members")
    found = components(found.toDF("a", "b").union(verified(pairs_apart(members, docs), distinct, docs)))

    first = sketched.join(copies.where("n > 1").drop("n"), "copy", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))
    return (first.join(found.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.coalesce("component", "first").alias("group_id")))


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`, unique and in the order of `doc_id`, rows without one last.
    It is the id itself unless ids are missing or repeat."""
    odd = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
    if odd.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(0))
    return keep(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def row_groups(rows: DataFrame) -> DataFrame:
    """`_row` and `group`, the first row of the row's group, for `numbered` documents."""
    return near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "group")


def groups_of_all(docs: DataFrame) -> DataFrame:
    """As `near_duplicate_groups`, also for documents without an id.  Their group
    has the least id in it too, and null if no document in it has one."""
    if docs.where("doc_id IS NULL").isEmpty():
        return near_duplicate_groups(docs)
    rows = numbered(docs)
    ids = rows.select("_row", "doc_id")
    return row_groups(rows).join(ids, "_row").join(ids.toDF("group", "group_id"), "group").select("doc_id", "group_id")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return groups_of_all(read_corpus(spark, base))
