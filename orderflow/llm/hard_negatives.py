"""Hard negatives for contrastive training, found with an inverted multi-index.

A hard negative looks much like its anchor, yet carries another label: its inner product with
the anchor lies in a window below that of a positive, a row of the anchor's own label.

Vectors are cut into two halves with a codebook each, learned from a bounded sample. Every row
belongs to the cell of its two nearest code words. For an anchor, a cell's rows can score at
most the sum of two half-scores: the inner product with the code word plus the anchor's length
times the radius around it. A heap visits cells by that sum, from the highest down, and stops
once no later cell can change any window. Results are exact, whatever the sample was.

Cells are spread over shards of bounded size, large ones over several. An anchor is sent only
to shards with a cell that can matter to it. The first search finds the positives, the second
the negatives in the windows that the positives set.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import stored

#: Rows that codebooks are learned from. They decide how fast a search is, not what it finds.
SAMPLE_ROWS = 4096
SHARD_ROWS = 16_384
ANCHOR_BLOCK = 32_768
#: Rows scored at once; cells are gathered up to this number.
SCORED_ROWS = 2048
_ANY_SCORE = np.iinfo(np.int64)

_FOUND = "anchor_id bigint, anchor_window int, found_id bigint, score bigint"


class Codebook(NamedTuple):
    """Code words of one half, and the largest distance of any row to its own."""

    words: np.ndarray
    radii: np.ndarray

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (self.words**2).sum(axis=1) - 2 * points @ self.words.T
        codes = squares.argmin(axis=1)
        return codes, np.linalg.norm(points - self.words[codes], axis=1)

    def bounds(self, half: np.ndarray) -> np.ndarray:
        """The most that this half can add to an inner product, by code word."""
        return self.words @ half + np.linalg.norm(half) * self.radii


def learn_codebook(points: np.ndarray, size: int, rounds: int = 8) -> Codebook:
    """Code words by k-means, started from evenly spaced points."""
    points = np.unique(points, axis=0)
    words = points[:: max(1, len(points) // size)][:size].astype(float)
    for _ in range(rounds):
        codes = Codebook(words, np.zeros(len(words))).nearest(points)[0]
        for code in np.unique(codes):
            words[code] = points[codes == code].mean(axis=0)
    return Codebook(words, np.zeros(len(words)))


def _scoring_type(longest: float) -> type:
    """A number type in which inner products of vectors up to this length are exact."""
    return np.float32 if longest**2 < 1 << 24 else np.float64 if longest**2 < 1 << 53 else np.int64


class CellIndex:
    """Rows ordered by cell, for searches from the highest bound down."""

    def __init__(self, rows: pd.DataFrame, vectors: np.ndarray, books: tuple[Codebook, Codebook]):
        order = np.lexsort((rows["two"], rows["one"]))
        self.ids = rows["vec_id"].to_numpy()[order]
        self.labels = rows["label"].to_numpy()[order]
        longest = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
        self.longest = longest
        self.vectors = vectors[order]
        self.scored = {kind: self.vectors.astype(kind) for kind in {_scoring_type(longest)}}
        codes = [rows[half].to_numpy()[order] for half in ("one", "two")]
        self.books = []
        places = []
        for half, (book, code) in enumerate(zip(books, codes)):
            present, place = np.unique(code, return_inverse=True)
            radii = np.zeros(len(present))
            np.maximum.at(radii, place, rows[("far_one", "far_two")[half]].to_numpy()[order])
            self.books.append(Codebook(book.words[present], radii))
            places.append(place)
        cells, starts = np.unique(places[0] * len(self.books[1].words) + places[1], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.cells = {int(c): (int(s), int(e)) for c, s, e in zip(cells, starts, ends)}

    def visit(self, vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, start and end of each cell, in descending order of the bound."""
        middle = self.books[0].words.shape[1]
        sides = [self.books[0].bounds(vector[:middle]), self.books[1].bounds(vector[middle:])]
        orders = [np.argsort(-side, kind="stable") for side in sides]
        one, two = (side[order].tolist() for side, order in zip(sides, orders))
        width = len(two)
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < width:
                heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if not j and i + 1 < len(one):
                heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = self.cells.get(int(orders[0][i]) * width + int(orders[1][j]))
            if cell is not None:
                yield -bound, *cell

    def gathered(self, vector: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows of consecutive cells, about ``SCORED_ROWS`` at once, with the first cell's bound."""
        rows, size, highest = [], 0, 0.0
        for bound, start, end in self.visit(vector):
            highest = highest if rows else bound
            rows.append(np.arange(start, end))
            size += end - start
            if size >= SCORED_ROWS:
                yield highest, np.concatenate(rows)
                rows, size = [], 0
        if rows:
            yield highest, np.concatenate(rows)

    def search(
        self, vector: np.ndarray, skipped: tuple[str, int], lows: np.ndarray, highs: np.ndarray, most: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window, ids and scores of the ``most`` best rows with a score in each window.

        ``skipped`` names ``ids`` or ``labels`` and a value whose rows don't count.
        """
        kind = _scoring_type(max(self.longest, float(np.linalg.norm(vector.astype(float)))))
        if kind not in self.scored:
            self.scored[kind] = self.vectors.astype(kind)
        scored, own = self.scored[kind], vector.astype(kind)
        others = getattr(self, skipped[0])
        needed = lows.copy()
        empty = np.zeros(0, dtype=np.int64)
        best = [(empty, empty)] * len(lows)
        for bound, rows in self.gathered(vector.astype(float)):
            # scores are whole numbers, so one more covers what the bound loses by rounding
            if bound * (1 + 1e-9) + 1 < needed.min():
                break
            scores = (scored[rows] @ own).astype(np.int64)
            usable = (scores >= needed.min()) & (scores <= highs.max())
            rows, scores = rows[usable], scores[usable]
            usable = others[rows] != skipped[1]
            ids, scores = self.ids[rows[usable]], scores[usable]
            for window in range(len(lows)):
                fits = (scores >= needed[window]) & (scores <= highs[window])
                if fits.any():
                    all_ids = np.append(best[window][0], ids[fits])
                    all_scores = np.append(best[window][1], scores[fits])
                    order = np.lexsort((all_ids, -all_scores))[:most]
                    best[window] = all_ids[order], all_scores[order]
                    if len(order) == most:
                        needed[window] = best[window][1][-1]
        for window, (ids, scores) in enumerate(best):
            if len(ids):
                yield window, ids, scores


class Layout(NamedTuple):
    """How vectors are stored, and the shards that hold the rows of each cell."""

    width: int
    stored_as: str
    books: tuple[Codebook, Codebook]
    cells: np.ndarray
    first_shard: np.ndarray
    shards: np.ndarray

    def vectors(self, column: pd.Series) -> np.ndarray:
        flat = np.frombuffer(b"".join(column), dtype=self.stored_as)
        return flat.reshape(-1, self.width).astype(np.int64)

    def reachable(self, vector: np.ndarray, floor: int) -> np.ndarray:
        """Shards with a cell whose rows may score ``floor`` or more."""
        middle = self.width // 2
        one = self.books[0].bounds(vector[:middle].astype(float))
        two = self.books[1].bounds(vector[middle:].astype(float))
        bounds = one[self.cells[:, 0]] + two[self.cells[:, 1]]
        able = bounds * (1 + 1e-9) + 1 >= floor
        first, count = self.first_shard[able], self.shards[able]
        whole = np.repeat(first, count)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.unique(whole + inner)


def _place_cells(coded: DataFrame, layout: Layout) -> Layout:
    """Deal the cells to shards of about ``SHARD_ROWS`` rows; the radii cover every row."""
    # at most one row for each pair of code words
    cells = (
        coded.groupBy("one", "two")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("far_one").alias("far_one"), F.max("far_two").alias("far_two"))
        .toPandas()
        .sort_values(["one", "two"])
    )
    books = []
    for half, book in zip(("one", "two"), layout.books):
        radii = np.zeros(len(book.words))
        np.maximum.at(radii, cells[half].to_numpy(), cells[f"far_{half}"].to_numpy())
        books.append(Codebook(book.words, radii))
    first, count, shard, filled = [], [], 0, 0
    for rows in cells["rows"]:
        if filled and filled + rows > SHARD_ROWS:
            shard, filled = shard + 1, 0
        parts = -(-rows // SHARD_ROWS)
        first.append(shard)
        count.append(parts)
        shard, filled = (shard, filled + rows) if parts == 1 else (shard + parts, 0)
    return layout._replace(
        books=tuple(books),
        cells=cells[["one", "two"]].to_numpy(dtype=np.int64).reshape(-1, 2),
        first_shard=np.array(first, dtype=np.int64),
        shards=np.array(count, dtype=np.int64),
    )


def _search_shards(
    placed: DataFrame, anchors: DataFrame, blocks: int, layout: Layout, most: int, same_label: bool
) -> DataFrame:
    """The best rows of each shard in each window of the anchors that were sent to it."""

    def search(rows: pd.DataFrame, visiting: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, dtype=np.int64),) * 4]
        if len(rows) and len(visiting):
            vectors = layout.vectors(rows["vector"])
            labels = rows["label"].to_numpy()
            wanted = np.unique(visiting["label"]) if same_label else [None]
            parts = {w: slice(None) if w is None else np.flatnonzero(labels == w) for w in wanted}
            indexes = {
                w: CellIndex(rows.iloc[part], vectors[part], layout.books)
                for w, part in parts.items()
                if w is None or len(part)
            }
            for anchor, label, vector, lows, highs in zip(
                visiting["vec_id"], visiting["label"], layout.vectors(visiting["vector"]),
                visiting["lows"], visiting["highs"],
            ):
                index = indexes.get(label if same_label else None)
                if index is None:
                    continue
                skipped = ("ids", anchor) if same_label else ("labels", label)
                for window, ids, scores in index.search(
                    vector, skipped, np.array(lows), np.array(highs), most
                ):
                    size = len(ids)
                    found.append((np.full(size, anchor), np.full(size, window), ids, scores))
        columns = [np.concatenate(column) for column in zip(*found)]
        return pd.DataFrame(dict(zip(["anchor_id", "anchor_window", "found_id", "score"], columns)))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            floors = [min(lows) for lows in batch["lows"]]
            shards = [layout.reachable(v, f) for v, f in zip(layout.vectors(batch["vector"]), floors)]
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256].assign(shard=shards[start : start + 256])
                yield part.explode("shard").dropna(subset="shard").astype({"shard": "int64"})

    routed = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).mapInPandas(
        send,
        "vec_id bigint, label bigint, vector binary, lows array<bigint>, highs array<bigint>, "
        "block bigint, shard bigint",
    )
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    every = placed.withColumn("block", F.explode(numbers))
    return (
        every.groupBy("shard", "block")
        .cogroup(routed.groupBy("shard", "block"))
        .applyInPandas(search, _FOUND)
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds ``vec_id``, ``label`` and ``vector``, an array of whole numbers. Scores are
    inner products with the anchor; equal ones are ordered by ascending id. For each of an
    anchor's first ``positives`` other rows of its label come the first ``negatives`` rows of
    other labels that score from ``low_percent`` to ``high_percent`` of the positive's score.

    Defined results: rows with a null id, label, vector or component take no part; shorter
    vectors are filled up with zeros; rows that repeat an id count one by one, but never as
    positives of that id; anchors without a positive, or positives without a negative in their
    window, are left out; an empty table gives an empty result. Other columns are not read.
    """
    spark = rows.sparkSession
    usable = rows.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull())
    ).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        F.col("vector").cast("array<bigint>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    total = usable.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_anchor").alias("anchors"),
        F.max(F.size("vector")).alias("width"),
        F.coalesce(F.max(largest), F.lit(0)).alias("largest"),
    ).first()
    width = max(2, total["width"] or 0)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    kind = "<i2" if total["largest"] < 1 << 15 else "<i4" if total["largest"] < 1 << 31 else "<i8"

    def padded(vectors: pd.Series) -> np.ndarray:
        table = np.zeros((len(vectors), width), dtype=np.int64)
        for i, vector in enumerate(vectors):
            table[i, : len(vector)] = vector
        return table

    known = padded(sample["vector"])
    size = int(min(64, max(2, (total["rows"] / 512) ** 0.5)))
    middle = width // 2
    if len(known):
        books = (learn_codebook(known[:, :middle], size), learn_codebook(known[:, middle:], size))
    else:
        books = tuple(Codebook(np.zeros((1, w)), np.zeros(1)) for w in (middle, width - middle))
    none = np.zeros(0, dtype=np.int64)
    layout = Layout(width, kind, books, none.reshape(0, 2), none, none)
    sample_labels = sample["label"].to_numpy()
    sample_ids = sample["vec_id"].to_numpy()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = padded(batch["vector"])
            one, far_one = books[0].nearest(vectors[:, :middle].astype(float))
            two, far_two = books[1].nearest(vectors[:, middle:].astype(float))
            packed = [v.tobytes() for v in vectors.astype(kind)]
            yield batch[["vec_id", "label", "is_anchor"]].assign(
                vector=packed, one=one, two=two, far_one=far_one, far_two=far_two
            )

    coded = stored(
        usable.withColumn("is_anchor", F.coalesce("is_anchor", F.lit(False))).mapInPandas(
            encode,
            "vec_id bigint, label bigint, is_anchor boolean, vector binary, one int, two int, "
            "far_one double, far_two double",
        ),
        "multi-index",
    )
    layout = _place_cells(coded, layout)
    cells = pd.DataFrame(layout.cells, columns=["one", "two"]).assign(
        first=layout.first_shard, shards=layout.shards
    )
    cell_table = spark.createDataFrame(
        cells.to_numpy().tolist(), "one int, two int, first bigint, shards bigint"
    )
    placed = stored(
        coded.join(F.broadcast(cell_table), ["one", "two"])
        .withColumn("shard", F.col("first") + F.pmod(F.xxhash64("vec_id"), "shards"))
        .drop("first", "shards"),
        "multi-index-shards",
    )
    searched = placed.drop("is_anchor")
    blocks = -(-total["anchors"] // ANCHOR_BLOCK) or 1

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What the sample's own positives score is a floor for those of all rows."""
        exact = known.astype(float) if total["largest"] ** 2 * width < 1 << 53 else known
        for batch in batches:
            lows = []
            for anchor, label, vector in zip(batch["vec_id"], batch["label"], layout.vectors(batch["vector"])):
                own = exact[(sample_labels == label) & (sample_ids != anchor)] @ vector.astype(exact.dtype)
                enough = len(own) >= positives
                lows.append([int(np.partition(own, -positives)[-positives]) if enough else _ANY_SCORE.min])
            yield batch.assign(lows=lows, highs=[[_ANY_SCORE.max]] * len(batch))

    anchors = placed.where("is_anchor").select("vec_id", "label", "vector")
    windowed = "vec_id bigint, label bigint, vector binary, lows array<bigint>, highs array<bigint>"
    near = _search_shards(
        searched, anchors.mapInPandas(with_floor, windowed), blocks, layout, positives, same_label=True
    )
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    chosen = stored(
        near.withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .select(
            "anchor_id",
            (F.col("place") - 1).alias("anchor_window"),
            F.col("found_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        "positives",
    )
    score = F.col("positive_score").cast("decimal(20,0)")
    limits = (
        chosen.withColumn("low", F.ceil(score * low_percent / 100).cast("bigint"))
        .withColumn("high", F.floor(score * high_percent / 100).cast("bigint"))
        .groupBy("anchor_id")
        .agg(F.array_sort(F.collect_list(F.struct("anchor_window", "low", "high"))).alias("limits"))
        .select(
            F.col("anchor_id").alias("vec_id"),
            F.col("limits.low").alias("lows"),
            F.col("limits.high").alias("highs"),
        )
    )
    hard = _search_shards(
        searched, anchors.join(limits, "vec_id"), blocks, layout, negatives, same_label=False
    )
    by_window = Window.partitionBy("anchor_id", "anchor_window").orderBy(F.desc("score"), "found_id")
    return (
        hard.withColumn("rank", F.row_number().over(by_window))
        .where(F.col("rank") <= negatives)
        .join(chosen, ["anchor_id", "anchor_window"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("found_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
