"""Hard negatives for contrastive training: rows of another label that score nearly as high
as a positive.

Scores are inner products, searched without comparing every anchor with every row. Rows come in
buckets of similar length, longest first, with a sorted list of values for each coordinate. If an
anchor has to score at least ``s`` with a row of at most a certain length, then the row's value in
any one coordinate must lie in a range that follows from ``s``, the anchor's value there and both
lengths. The search takes these ranges in the coordinates where the anchor is largest, finds them
in the sorted lists and keeps the rows that lie in all of them. Only these are scored. ``s`` rises
as better rows are found, until whole buckets are out of reach.

Anchors and rows are dealt out in blocks: a task holds one block of anchors and streams one block
of rows past them, so neither has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize

LONGEST = 1 << 26  # up to this length every inner product is exact in double precision
ANCHOR_BLOCK = 1 << 16
ROW_BLOCK = 1 << 13  # rows of a block in small tables; they grow once there are ROW_BLOCKS blocks
MOST_BLOCK = 1 << 22
ROW_BLOCKS = 256
BUCKET = 1 << 12
TOGETHER = 1 << 8  # anchors searched at once
FOCUS = 3  # coordinates in which an anchor's ranges are looked up

FOUND = "anchor_id long, slot int, vec_id long, score long"


def feasible_ranges(value: np.ndarray, length: np.ndarray, longest: float, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of a row's value in a coordinate, if the row is at most ``longest`` and scores ``least``
    or more with an anchor that has ``value`` there and the given ``length``.

    The angle between the anchor and a row of full length is at most the one that gives ``least``,
    and the row's angle to the axis differs from the anchor's by no more than that. Shorter rows
    lie between those of full length.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.nan_to_num(least / (length * longest), nan=-1.0)
        axis = np.arccos(np.clip(np.nan_to_num(value / length), -1, 1))
    between = np.arccos(np.clip(needed, -1, 1))
    slack = 0.01 + 1e-6 * longest  # for rounding; a wider range loses nothing
    low, high = (longest * np.cos(np.clip(angle, 0, np.pi)) for angle in (axis + between, axis - between))
    return np.where(needed > 1 + 1e-9, np.inf, low - slack), high + slack


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, longest
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0).T.copy()

    def candidates(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows within all ranges of at least one anchor. ``focus``, ``low``, ``high``: a row per anchor."""
        n = len(self.ids)
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            first[here] = np.searchsorted(self.sorted[f], low[here], "left")
            last[here] = np.searchsorted(self.sorted[f], high[here], "right")
        count = np.maximum(last - first, 0)
        if (count == n).all(axis=1).any():
            return np.arange(n)  # some anchor can reach every row
        wanted = np.zeros(n, bool)
        for a in np.flatnonzero((count > 0).all(axis=1)):
            shortest, *others = np.argsort(count[a])
            rows = self.order[first[a, shortest] : last[a, shortest], focus[a, shortest]]
            rows = rows[~wanted[rows]]
            for o in others:
                values = self.vectors[rows, focus[a, o]]
                rows = rows[(values >= low[a, o]) & (values <= high[a, o])]
            wanted[rows] = True
        return np.flatnonzero(wanted)


class Search:
    """Best rows for a block of anchors.

    Each anchor has slots with a lowest and a highest score. A slot takes the ``k`` best rows in
    between, of the anchor's own label or of the others; the anchor itself never counts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> None:
        order = np.argsort(np.abs(vectors).argmax(axis=1), kind="stable")  # anchors with like ranges side by side
        self.ids, self.labels, self.vectors, self.low, self.high = (x[order] for x in (ids, labels, vectors, low, high))
        self.low = np.where(self.low <= self.high, self.low, np.inf)  # nothing reaches a slot without room
        self.k, self.same = k, same
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.focus = np.argsort(-np.abs(self.vectors), axis=1, kind="stable")[:, :FOCUS]
        self.found = [np.zeros((4, 0), np.int64) for _ in range(0, len(ids), TOGETHER)]  # anchor, slot, id, score

    def look(self, bucket: Bucket) -> None:
        narrow = max(self.lengths.max(initial=0), bucket.longest) ** 2 < 1 << 24  # then single precision is exact
        rows = bucket.vectors.astype(np.float32) if narrow else bucket.vectors
        for part in range(len(self.found)):
            at = slice(part * TOGETHER, (part + 1) * TOGETHER)
            least = self.low[at].min(axis=1)
            alive = np.flatnonzero(least <= self.lengths[at] * bucket.longest * (1 + 1e-9)) + at.start
            if len(alive) == 0:
                continue
            focus = self.focus[alive]
            values = np.take_along_axis(self.vectors[alive], focus, axis=1)
            lengths, needed = self.lengths[alive][:, None], self.low[alive].min(axis=1)[:, None]
            candidates = bucket.candidates(focus, *feasible_ranges(values, lengths, bucket.longest, needed))
            if len(candidates) == 0:
                continue
            scores = self.vectors[alive].astype(rows.dtype) @ rows[candidates].T
            right = (self.labels[alive][:, None] == bucket.labels[candidates]) == self.same
            right &= self.ids[alive][:, None] != bucket.ids[candidates]
            self._take(part, alive, bucket.ids[candidates], scores, right)

    def _take(self, part: int, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray, right: np.ndarray) -> None:
        new = [self.found[part]]
        for slot in range(self.low.shape[1]):
            fits = right & (scores >= self.low[anchors, slot][:, None]) & (scores <= self.high[anchors, slot][:, None])
            many = np.flatnonzero(fits.sum(axis=1) > 4 * self.k)
            if len(many):  # only those that reach the k-th best one can stay
                best = np.where(fits[many], scores[many], -np.inf)
                fits[many] &= best >= np.partition(best, -self.k, axis=1)[:, -self.k][:, None]
            a, r = np.nonzero(fits)
            new.append(np.stack([anchors[a], np.full(len(a), slot), ids[r], scores[a, r].astype(np.int64)]))
        found = np.concatenate(new, axis=1)
        found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
        group = found[0] * self.low.shape[1] + found[1]
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        self.found[part] = found = found[:, place < self.k]
        full = found[:, place[place < self.k] == self.k - 1]
        self.low[full[0], full[1]] = np.maximum(self.low[full[0], full[1]], full[3])

    def results(self) -> pa.RecordBatch:
        anchor, slot, ids, scores = np.concatenate(self.found, axis=1)
        columns = [pa.array(self.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(ids), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")])


def _dense(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; short ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(width: int, slots: int, k: int, same: bool):
    """The search over partitions that hold cells one after the other: anchors first, then rows
    from long to short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors, search, waiting = None, [], None, []

        def flush() -> None:
            nonlocal search, waiting
            if anchors and search is None:
                ids, labels, vectors, low, high = (np.concatenate(x) for x in zip(*anchors))
                search = Search(ids, labels, vectors, low, high, k, same)
            if waiting and search is not None:
                ids, labels, vectors, lengths = (np.concatenate(x) for x in zip(*waiting))
                search.look(Bucket(ids, labels, vectors, float(lengths.max())))
            waiting = []

        for batch in batches:
            cells = batch.column("cell").to_numpy()
            is_row = batch.column("is_row").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (is_row[1:] != is_row[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                if cells[start] != cell:
                    flush()
                    if search is not None:
                        yield search.results()
                    cell, anchors, search = cells[start], [], None
                for first in range(start, end, BUCKET):
                    piece = batch.slice(first, min(BUCKET, end - first))
                    ids, labels = piece.column("vec_id").to_numpy(), piece.column("label").to_numpy()
                    vectors = _dense(piece.column("vector"), width)
                    if is_row[start]:
                        waiting.append((ids, labels, vectors, piece.column("length").to_numpy()))
                        if sum(len(w[0]) for w in waiting) >= BUCKET:
                            flush()
                    else:
                        anchors.append((ids, labels, vectors, _dense(piece.column("low"), slots), _dense(piece.column("high"), slots)))
        flush()
        if search is not None:
            yield search.results()

    return run


def best_rows(anchors: DataFrame, rows: DataFrame, slots: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best ``rows`` for each slot of each anchor: ``anchor_id, slot, vec_id, score, rank``.

    Both tables have ``vec_id, label, vector, length``; anchors also have ``low`` and ``high``, arrays
    with the lowest and highest score of each slot. Higher scores come first, then smaller ids.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    width = max(table.agg(F.max(F.size("vector"))).first()[0] or 0 for table in (anchors, rows))
    anchor_blocks = max(1, -(-n_anchors // ANCHOR_BLOCK))
    row_blocks = max(1, min(ROW_BLOCKS, -(-n_rows // ROW_BLOCK)), -(-n_rows // MOST_BLOCK))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    none = F.lit(None).cast("array<double>")
    dealt = anchors.withColumn("row_block", every(row_blocks)).withColumn("cell", block(anchor_blocks) * row_blocks + F.col("row_block"))
    passing = rows.withColumns({"low": none, "high": none}).withColumn("anchor_block", every(anchor_blocks))
    passing = passing.withColumn("cell", F.col("anchor_block") * row_blocks + block(row_blocks))
    columns = ["vec_id", "label", "vector", "length", "low", "high", "cell"]
    cells = dealt.select(*columns, F.lit(False).alias("is_row")).unionByName(passing.select(*columns, F.lit(True).alias("is_row")))
    # Numbered ranges keep cells apart, where a hash could put several into one task.
    cells = cells.repartitionByRange(anchor_blocks * row_blocks, "cell").sortWithinPartitions("cell", "is_row", F.desc("length"), "vec_id")
    found = cells.mapInArrow(_search(width, slots, k, same), FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def integer_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector, length`` with components ``floor(scale * x)``.

    Left out are rows without id, label or vector, with a component that is null or not finite,
    and vectors too long for exact scores (2^26 after scaling). Of several rows with one id,
    the smallest counts. Vectors may differ in size; missing components are 0.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & usable)
    known = known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))
    known = known.withColumn("length", length).where(F.col("length") < LONGEST)
    known = known.withColumn("vector", F.col("vector").cast("array<int>"))
    known = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("row"))
    return known.select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: Sequence[int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score between
    two percentages of the positive's score.

    ``vectors`` is a table of ``integer_vectors``. Positives have the anchor's label, negatives don't;
    an anchor is neither. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A positive without such rows, or with a negative score, has no result.
    """
    vectors = materialize(vectors, "vectors")
    anchors = vectors.where(is_anchor)
    anything = anchors.withColumns({"low": F.array(F.lit(-float("inf"))), "high": F.array(F.lit(float("inf")))})
    near = best_rows(anything, vectors, 1, positives, same=True)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    near = materialize(near, "positives")
    lowest, highest = percent

    def part(score: Column, of_hundred: int, up: bool) -> Column:
        """That many hundredths of the score, rounded up or down without loss."""
        product = score * of_hundred
        return ((product + F.pmod(-product, F.lit(100)) if up else product - F.pmod(product, F.lit(100))) / 100).cast("double")

    scores = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.try_element_at("near", i)["score"])
    bounds = {
        # Slots that an anchor doesn't use have no room.
        "low": F.transform(scores, lambda s: F.coalesce(part(s, lowest, up=True), F.lit(1.0))),
        "high": F.transform(scores, lambda s: F.coalesce(part(s, highest, up=False), F.lit(0.0))),
    }
    bounded = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).withColumns(bounds)
    found = best_rows(bounded, vectors, positives, negatives, same=False)
    chosen = near.select("anchor_id", F.inline("near")).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
