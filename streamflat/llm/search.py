"""Exact BM25 search of many queries over all documents.

Each task indexes a shard of the documents and runs every query on it; the best
of all shards are merged.  Document frequencies and the mean length are counted
over the whole corpus first, so scores don't depend on the shards.  Within a
shard, one matrix product adds up the frequent words of many queries, and postings
those of rarer words.  Documents that reach the k-th best within the product's
rounding error are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamflat.llm.near_duplicates import words_of
from streamflat.llm.tables import keep, read_corpus
from streamflat.session import work_path

K1, B = 1.2, 0.75
BEST = 10
SHARD_TEXTS = 20_000
BLOCK = 64  # documents
QUERIES = 200  # that share a matrix product
FREQUENT = 0.1  # share of a shard's documents that hold a frequent word
QUERY_EVERY = 50


class Terms(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return value


def term_counts(text: str | None, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct terms, in order, and how often each occurs."""
    words = words_of(text)
    return np.unique(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)), return_counts=True)


class Shard:
    """An inverted index of some documents, shortest first, for `search`."""

    def __init__(self, ids: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], mean_length: float):
        lengths = np.array([counts.sum() for _, counts in vectors], np.float64)
        order = np.argsort(lengths, kind="stable")
        self.ids = np.array(ids, np.int64)[order]
        vectors = [vectors[i] for i in order]
        sizes = [len(terms) for terms, _ in vectors]
        terms, counts = (np.concatenate([v[i] for v in vectors]) for i in (0, 1))
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        norm = K1 * (1 - B + B * lengths[order] / max(mean_length, 1e-9))
        impact = (counts * (K1 + 1) / (counts + np.repeat(norm, sizes))).astype(np.float32)
        by_term = np.argsort(terms, kind="stable")
        self.terms, self.starts = np.unique(terms[by_term], return_index=True)
        self.starts = np.append(self.starts, len(terms))
        self.sizes = np.diff(self.starts)
        # A posting's document and impact lie side by side: they are always read together.
        self.postings = np.column_stack([doc[by_term], impact[by_term].view(np.int32)]).view(np.int64).ravel()
        frequent = np.flatnonzero(self.sizes > max(BLOCK, FREQUENT * len(ids)))
        blocks = -(-len(ids) // BLOCK)
        self.rows = np.full(len(self.terms), -1)
        self.rows[frequent] = np.arange(len(frequent))
        self.frequent = np.zeros((len(frequent), blocks * BLOCK), np.float32)
        for row, term in enumerate(frequent):
            docs, impacts = self._opened([self.postings[self.starts[term]:self.starts[term + 1]]])
            self.frequent[row, docs] = impacts

    @staticmethod
    def _opened(postings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The documents and impacts of several words' postings."""
        both = np.concatenate(postings)
        return both.view(np.int32)[::2], both.view(np.float32)[1::2]

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], best: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, its terms and their weights, the ids and scores of the
        `best` documents that share a term with it; equal scores go to the smaller id."""
        held, wide = [], np.zeros((len(queries), len(self.frequent)), np.float32)
        for i, (terms, weights) in enumerate(queries):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            at, weights = at[known], weights[known].astype(np.float64)
            dense = self.rows[at] >= 0
            rows = self.rows[at[dense]]
            wide[i, rows] = weights[dense]
            held.append((at[~dense], weights[~dense], rows, weights[dense]))
        for sums, query in zip(wide @ self.frequent, held):
            yield self._best(sums, *query, best)

    def _best(self, sums: np.ndarray, rare: np.ndarray, rare_weights: np.ndarray, rows: np.ndarray, weights: np.ndarray,
              best: int) -> tuple[np.ndarray, np.ndarray]:
        partial = np.zeros(len(sums))
        if len(rare):
            docs, impacts = self._opened([self.postings[a:b] for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())])
            partial = np.bincount(docs, np.repeat(rare_weights, self.sizes[rare]) * impacts, len(sums))
        sums = sums + partial
        slack = 1e-3 + 4 * np.finfo(np.float32).eps * len(rows) * sums.max()
        # The best documents of as many blocks are no better than the best of all.
        most = sums.reshape(-1, BLOCK).max(axis=1)
        docs = np.flatnonzero(sums >= np.partition(most, -best)[-best] - slack) if best < len(most) else np.arange(len(self.ids))
        if best < len(docs):
            docs = docs[sums[docs] >= np.partition(sums[docs], -best)[-best] - slack]
        docs = docs[(docs < len(self.ids)) & (sums[docs] > 0)]
        scores = np.round(partial[docs] + (weights[:, None] * self.frequent[rows[:, None], docs]).sum(axis=0), 6)
        order = np.lexsort((self.ids[docs], -scores))[:best]
        order = order[scores[order] > 0]
        return self.ids[docs[order]], scores[order]


def weighted_queries(docs: DataFrame, queries: DataFrame) -> tuple[DataFrame, float]:
    """Every query's distinct terms with their inverse document frequencies, as
    `query_id`, `terms`, `weights`; and the mean length of the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Terms()
        for batch in batches:
            found = [term_counts(text, hashes) for text in batch.column(0).to_pylist()]
            terms, n = np.unique(np.concatenate([terms for terms, _ in found]), return_counts=True)
            words = sum(int(counts.sum()) for _, counts in found)
            yield pa.RecordBatch.from_arrays([pa.array([None, None, *terms], pa.int64()), pa.array([True, False] + [None] * len(terms)),
                                              pa.array(np.r_[len(found), words, n])], names=["term", "texts", "n"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Terms()
        for batch in batches:
            terms = [term_counts(text, hashes)[0] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["query_id", "terms"])

    counts = keep(docs.select("text").mapInArrow(count, "term long, texts boolean, n long").groupBy("term", "texts").agg(F.sum("n").alias("n")), "terms")
    totals = {row["texts"]: row["n"] for row in counts.where("term IS NULL").collect()}
    texts = totals.get(True, 0)
    asked = queries.select("doc_id", "text").mapInArrow(split, "query_id long, terms array<long>").select("query_id", F.explode("terms").alias("term"))
    weight = F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = asked.join(counts.where("term IS NOT NULL"), "term").select("query_id", F.struct("term", weight.alias("weight")).alias("t"))
    grouped = weighted.groupBy("query_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return grouped.select("query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), totals.get(False, 0) / max(texts, 1)


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents of each query by BM25, as `query_id`, `rank` (from 1),
    `doc_id` and `score`.

    Both inputs hold `doc_id` and `text`; a query is all distinct words of its
    text.  Only documents that share a word with it are found, so a null or empty
    text finds and is found by nothing.  Equal scores are ranked by id.
    """
    spark = docs.sparkSession
    asked, mean_length = weighted_queries(docs, queries)
    folder = work_path(spark, "queries")
    asked.write.parquet(folder)
    # Tasks stream the queries from the shared folder: they may be too many to broadcast.

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        hashes, ids, vectors = Terms(), [], []

        def found() -> Iterator[pd.DataFrame]:
            shard = Shard(ids, vectors, mean_length)
            store, path = fs.FileSystem.from_uri(folder)
            for block in ds.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=QUERIES):
                if block.num_rows:
                    queries = [(terms.values.to_numpy(), weights.values.to_numpy()) for terms, weights in zip(block.column("terms"), block.column("weights"))]
                    hits, scores = zip(*shard.search(queries, best))
                    query_ids = block.column("query_id").to_pandas().repeat([len(found) for found in hits])
                    yield pd.DataFrame({"query_id": query_ids.to_numpy(), "doc_id": np.concatenate(hits), "score": np.concatenate(scores)})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                vector = term_counts(text, hashes)
                if len(vector[0]):
                    ids.append(doc_id)
                    vectors.append(vector)
            if len(ids) >= SHARD_TEXTS:
                yield from found()
                ids, vectors = [], []
        if ids:
            yield from found()

    shards = -(-docs.count() // SHARD_TEXTS) or 1
    hits = docs.select("doc_id", "text").coalesce(shards).mapInPandas(run, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents most like every QUERY_EVERY-th one, itself included."""
    docs = read_corpus(spark, base)
    return search(docs, docs.where(F.col("doc_id") % QUERY_EVERY == 0))
