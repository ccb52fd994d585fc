"""Benchmark items inside training documents, found by SimHash over item-sized windows.

Texts are compared as bags of five-word runs, once with equal weights and once with less
weight for runs that several benchmark items share; either similarity counts. For every item length, the windows of that length in a document get
a 64-bit SimHash. Splitting the hash into eight bytes guarantees that a window within
``RADIUS`` bits of an item has a byte within two bits of the item's, so a small table
per byte yields all of them. The similarity of each such window is then
computed exactly.

A window is no more similar to an item than the share of its weight that lies in runs of
items, so only windows that reach the similarity by this bound are hashed. Everything happens in the task that reads the
document; nothing is shuffled. The whole benchmark travels to the tasks as one index, whose
items are compared with a document's windows in blocks of ``BLOCK_ITEMS``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.words import mix, shingles, word_hashes

RUN = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCK_ITEMS = 2000

_SEEN_BITS = (1 << 20) - 1
_LEAKS = "array<struct<item:int,similarity:double,first_word:long,n_words:long>>"
_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _votes(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted votes of the runs for the 64 bits of a SimHash."""
    bits = np.unpackbits(mix(runs).view(np.uint8).reshape(-1, 8), axis=1)
    return (bits * 2.0 - 1.0) * weights[:, None]


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1)


@dataclass
class ItemIndex:
    """Benchmark items in groups: number of runs, equal weights or not, items, fingerprints, near bytes."""

    runs: np.ndarray
    weights: np.ndarray
    bags: dict[int, tuple[np.ndarray, np.ndarray]]
    groups: list[tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]]
    seen: np.ndarray

    @classmethod
    def build(cls, texts: list[str | None]) -> "ItemIndex":
        """Items are known by their place in ``texts``; those under five words are left out."""
        words = {i: word_hashes(t) for i, t in enumerate(texts)}
        runs = {i: shingles(w, RUN) for i, w in words.items() if len(w) >= RUN}
        every = [np.unique(r) for r in runs.values()]
        known, items = np.unique(np.concatenate(every or [np.zeros(0, np.uint64)]), return_counts=True)
        index = cls(known, 1.0 / np.maximum(items, 1),
                    {i: np.unique(r, return_counts=True) for i, r in runs.items()},
                    [], np.zeros(_SEEN_BITS + 1, dtype=bool))
        index.seen[known & np.uint64(_SEEN_BITS)] = True
        # With less weight for shared runs, an item without any is never less similar than with equal weights.
        sharing = {i for i, r in runs.items() if (index.weigh(r)[0] < 1).any()}
        for size in sorted({len(r) for r in runs.values()}):
            members = [i for i, r in runs.items() if len(r) == size]
            for equal, chosen in ((False, members), (True, [i for i in members if i in sharing])):
                for first in range(0, len(chosen), BLOCK_ITEMS):
                    block = chosen[first:first + BLOCK_ITEMS]
                    prints = np.concatenate([_fingerprints(_votes(
                        runs[i], index.weigh(runs[i], equal)[0]).sum(axis=0)[None]) for i in block])
                    near = np.stack([_BYTE_DISTANCE[:, prints[:, b]] <= 2 for b in range(8)])
                    index.groups.append((size, equal, np.array(block), prints, near))
        return index

    def weigh(self, runs: np.ndarray, equal: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each run, and whether any item holds it."""
        if not len(self.runs):
            return np.ones(len(runs)), np.zeros(len(runs), dtype=bool)
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        known = self.runs[at] == runs
        return np.where(known & (not equal), self.weights[at], 1.0), known

    def similarity(self, item: int, window: np.ndarray, equal: bool = False) -> float:
        """Weighted Jaccard similarity of an item and a window, repeats counted."""
        mine, n_mine = self.bags[item]
        theirs, n_theirs = np.unique(window, return_counts=True)
        _, i, j = np.intersect1d(mine, theirs, assume_unique=True, return_indices=True)
        shared = (self.weigh(mine[i], equal)[0] * np.minimum(n_mine[i], n_theirs[j])).sum()
        total = (self.weigh(mine, equal)[0] * n_mine).sum() + (self.weigh(theirs, equal)[0] * n_theirs).sum() - shared
        return float(shared / total)

    def search(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of each item's best window in ``text``."""
        runs = shingles(word_hashes(text), RUN)
        # Most runs are in no item, which a table over their low bits mostly shows.
        hits = np.flatnonzero(self.seen[runs & np.uint64(_SEEN_BITS)])
        hits = hits[self.weigh(runs[hits])[1]]
        if not len(hits):
            return []
        best: dict[int, tuple[float, int, int]] = {}
        reach = max(group[0] for group in self.groups)
        for stretch in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
            low = max(0, stretch[0] - reach)
            part = runs[low:stretch[-1] + reach + 1]
            for equal in sorted({group[1] for group in self.groups}):
                self._search_part(part, equal, int(low), best)
        return [(i, s, first, n) for i, (s, first, n) in sorted(best.items())]

    def _search_part(self, runs, equal, low, best) -> None:
        weights, known = self.weigh(runs, equal)
        sums = np.concatenate([np.zeros((1, 64)), np.cumsum(_votes(runs, weights), axis=0)])
        total = np.concatenate([[0.0], np.cumsum(weights)])
        shared = np.concatenate([[0.0], np.cumsum(weights * known)])
        for size, weighing, members, prints, near in self.groups:
            length = min(size, len(runs))
            if weighing != equal or length < SIMILARITY * size:
                continue
            # The similarity is at most the share of the window's weight that any item holds.
            starts = np.flatnonzero(shared[length:] - shared[:-length]
                                    >= (total[length:] - total[:-length]) * (SIMILARITY - 1e-9))
            if not len(starts):
                continue
            windows = _fingerprints(sums[starts + length] - sums[starts])
            close = np.zeros((len(starts), len(members)), dtype=bool)
            for b in range(8):
                close |= near[b][windows[:, b]]
            at, of = np.nonzero(close)
            within = np.bitwise_count(windows[at] ^ prints[of]).sum(axis=1) <= RADIUS
            for w, m in zip(at[within], of[within]):
                start, item = int(starts[w]), int(members[m])
                value = self.similarity(item, runs[start:start + length], equal)
                if value >= SIMILARITY and value > best.get(item, (0.0,))[0]:
                    best[item] = (value, low + start, length + RUN - 1)


def _searcher(index: ItemIndex):
    @F.pandas_udf(_LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item": i, "similarity": s, "first_word": first, "n_words": n}
                           for i, s, first, n in index.search(t)] for t in texts])
    # Spark may repeat a deterministic function in filters that it derives from a plan.
    return leaks.asNondeterministic()


def _leaks(benchmark: DataFrame, text: str, item: str, item_text: str) -> tuple[Column, list]:
    """Column of the leaks in ``text``, and the item ids that its item numbers stand for."""
    rows = list(benchmark.select(item, item_text).toLocalIterator())
    return _searcher(ItemIndex.build([row[1] for row in rows]))(F.col(text)), [row[0] for row in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs`` and benchmark item that its text contains.

    The columns of ``docs`` are followed by ``leaked_item``, ``similarity`` (0.8 to 1),
    ``first_word`` and ``n_words``, the place of the best window. Null and short texts,
    and items under five words, match nothing; so does an empty benchmark. Equal items
    are each reported, repeated documents as often as they occur.
    """
    leaks, ids = _leaks(benchmark, text, item, item_text)
    spark = docs.sparkSession
    names = spark.createDataFrame(
        [(i, v) for i, v in enumerate(ids)], f"_item int, leaked_item {benchmark.schema[item].dataType.simpleString()}")
    found = docs.withColumn("_leak", F.explode(leaks)).withColumn("_item", F.col("_leak.item"))
    return (found.join(names, "_item")
            .select(*[found[c] for c in docs.columns], "leaked_item", "_leak.similarity",
                    "_leak.first_word", "_leak.n_words"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaks, _ = _leaks(benchmark, text, item, item_text)
    return docs.where(F.size(leaks) == 0)
