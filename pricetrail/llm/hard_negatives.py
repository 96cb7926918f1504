"""Hard negatives: vectors of another label that score nearly as high as positives.

Scores are inner products of integer vectors (see ``vectors``). For every anchor,
its best vectors of the same label are positives; for every positive, the best
vectors of other labels whose score lies within a window below the positive's
are its hard negatives.

Candidates are stored in order of label and place on a Hilbert curve, in blocks
of one label, each a row group of a Parquet file. A zone map holds the least and
greatest value of every component in a block. Interval arithmetic on these gives
the least and greatest score that an anchor can have in a block, so anchors read
only the blocks that can hold a better positive or reach one of their windows.

Anchors are searched many at a time, in tasks of their own. A task holds its
anchors, their best candidates so far and one block; zone maps are read in small
batches. Files of repeated attempts are never read, since only the zone maps of
accepted ones are kept.

Rows without a label or without integer form take no part, and vectors of
different lengths are not compared. Rows that share a ``vec_id`` are separate
vectors that are not compared with each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import open_folder, saved
from pricetrail.llm.vectors import integer_vectors, matrix
from pricetrail.session import fresh_dir

BLOCK_ROWS = 1024
TILE_ROWS = 1024
ANCHORS = 16_384
ZONES = 128
CURVE_BITS = 4

ORDER = ["size", "label", "place", "vec_id"]
BLOCKS = pa.schema([("vec_id", pa.int64()), ("point", pa.list_(pa.int32()))])
ZONE_MAPS = ("file string, row_group int, size int, label long, least array<int>, greatest array<int>")
NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
             "negative_score long")


def hilbert_places(points: np.ndarray, least: int, greatest: int) -> list[bytes]:
    """Places on the Hilbert curve through all dimensions, as sortable bytes.

    Each component becomes one of 16 steps between ``least`` and ``greatest``.
    Follows Skilling's transform: undo the curve's turns from the highest bit
    down, then read the bits as a Gray code.
    """
    n, size = points.shape
    steps = ((points.astype(np.int64) - least) << CURVE_BITS) // (greatest - least + 1)
    x = steps.astype(np.uint8).T.copy()
    for bit in range(CURVE_BITS - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for i in range(size):
            is_set = (x[i] >> bit) & 1 == 1
            swapped = np.where(is_set, 0, (x[0] ^ x[i]) & below).astype(np.uint8)
            x[0] ^= np.where(is_set, below, swapped)
            x[i] ^= swapped
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turns = np.zeros(n, dtype=np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        turns ^= np.where((x[-1] >> bit) & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= turns
    bits = [(x >> bit) & 1 for bit in range(CURVE_BITS - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(bits), axis=0).T]


def placed_vectors(table: DataFrame) -> DataFrame:
    """Labelled integer vectors with their length and place on the curve."""
    vectors = integer_vectors(table.where(F.col("label").isNotNull())).select(
        "vec_id", F.col("label").cast("long").alias("label"), "point", F.size("point").alias("size"))
    least, greatest = vectors.agg(F.min(F.array_min("point")), F.max(F.array_max("point"))).first()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                places = (hilbert_places(matrix(part["point"], size), least, greatest) if size
                          else [b""] * len(part))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(places, pa.binary())],
                                                 names=[*part.schema.names, "place"])

    return saved(vectors.mapInArrow(place, "vec_id long, label long, point array<int>, size int, place binary"),
                 "placed-vectors")


def write_blocks(vectors: DataFrame, folder: str) -> None:
    """Write the candidates of ``placed_vectors`` as blocks, and their zone maps."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, writer, held, group = f"block-{uuid.uuid4().hex}.parquet", None, None, 0

        def store(block: pa.Table) -> pa.RecordBatch:
            nonlocal writer, group
            size = block["size"][0].as_py()
            values = matrix(block["point"], size)
            if writer is None:
                writer = pq.ParquetWriter(files.open_output_stream(f"{root}/{name}", compression=None), BLOCKS)
            writer.write_table(block.select(BLOCKS.names).cast(BLOCKS), row_group_size=BLOCK_ROWS)
            group += 1
            return pa.RecordBatch.from_pylist([{
                "file": name, "row_group": group - 1, "size": size, "label": block["label"][0].as_py(),
                "least": values.min(axis=0).tolist(), "greatest": values.max(axis=0).tolist()}],
                schema=pa.schema([("file", pa.string()), ("row_group", pa.int32()), ("size", pa.int32()),
                                  ("label", pa.int64()), ("least", pa.list_(pa.int32())),
                                  ("greatest", pa.list_(pa.int32()))]))

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            kinds = np.column_stack([held["size"].to_numpy(), held["label"].to_numpy()])
            ends = [*(np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1), len(held)]
            at = 0
            for end in ends:
                while end - at >= BLOCK_ROWS or (at < end < len(held)):
                    yield store(held.slice(at, min(BLOCK_ROWS, end - at)))
                    at += min(BLOCK_ROWS, end - at)
            held = held.slice(at)
        if held is not None and len(held):
            yield store(held)
        if writer is not None:
            writer.close()

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    (vectors.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
     .select("vec_id", "label", "point", "size").mapInArrow(write, ZONE_MAPS).write.parquet(f"{folder}/zones"))


class Blocks:
    """Reads the blocks of a folder with the scores that anchors can have there."""

    def __init__(self, folder: str):
        self._files, self._root = open_folder(folder)
        self._zones = ds.dataset(f"{self._root}/zones", filesystem=self._files, format="parquet")
        self.read = 0

    def bounds(self, points: np.ndarray) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Each block with every anchor's least and greatest possible score."""
        size = points.shape[1]
        up, down = np.maximum(points, 0), np.minimum(points, 0)
        for batch in self._zones.to_batches(batch_size=ZONES, filter=ds.field("size") == size):
            if len(batch):
                least = matrix(batch["least"], size).T.astype(np.float64)
                greatest = matrix(batch["greatest"], size).T.astype(np.float64)
                lows, highs = up @ least + down @ greatest, up @ greatest + down @ least
                names = batch.select(["file", "row_group", "label"]).to_pylist()
                for k in np.argsort(-highs.max(axis=0), kind="stable"):
                    yield names[k], lows[:, k], highs[:, k]

    def vectors(self, block: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors of a block."""
        self.read += 1
        with self._files.open_input_file(f"{self._root}/{block['file']}") as stream:
            rows = pq.ParquetFile(stream).read_row_group(block["row_group"])
        return rows["vec_id"].to_numpy(), matrix(rows["point"], size).astype(np.float64)


class Best:
    """The ``count`` best candidates of each of ``n`` searches, ties by lesser id."""

    def __init__(self, n: int, count: int):
        self.scores = np.full((n, count), -np.inf)
        self.ids = np.zeros((n, count), dtype=np.int64)

    @property
    def least(self) -> np.ndarray:
        """The score that a further candidate must reach."""
        return self.scores[:, -1]

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        count = self.scores.shape[1]
        touched = np.unique(search)
        search = np.concatenate([np.repeat(touched, count), search])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, search))
        search, scores, ids = search[order], scores[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < count
        self.scores[search[kept], place[kept]] = scores[kept]
        self.ids[search[kept], place[kept]] = ids[kept]


def search_blocks(blocks: Blocks, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, positives: int,
                  negatives: int, window: tuple[int, int]) -> tuple[Best, list[Best]]:
    """The positives of some anchors, and the hard negatives of each positive."""
    size = points.shape[1]
    found = Best(len(ids), positives)
    for block, _, high in blocks.bounds(points):
        rows = np.flatnonzero((labels == block["label"]) & (high >= found.least))
        if len(rows):
            others, vectors = blocks.vectors(block, size)
            for part in np.array_split(rows, -(-len(rows) // TILE_ROWS)):
                scores = points[part] @ vectors.T
                i, j = np.nonzero((scores >= found.least[part, None]) & (others != ids[part, None]))
                found.add(part[i], scores[i, j], others[j])

    known = np.isfinite(found.scores)
    whole = np.where(known, found.scores, 0).astype(np.int64)
    least = np.where(known, -(-window[0] * whole // 100), np.inf)
    most = np.where(known, window[1] * whole // 100, -np.inf)
    mined = [Best(len(ids), negatives) for _ in range(positives)]
    for block, low, high in blocks.bounds(points):
        needed = [np.maximum(least[:, p], best.least) for p, best in enumerate(mined)]
        reach = np.array([(high >= needed[p]) & (low <= most[:, p]) & (least[:, p] <= most[:, p])
                          for p in range(positives)])
        rows = np.flatnonzero(reach.any(axis=0) & (labels != block["label"]))
        if len(rows):
            others, vectors = blocks.vectors(block, size)
            for part in np.array_split(rows, -(-len(rows) // TILE_ROWS)):
                scores = points[part] @ vectors.T
                for p, best in enumerate(mined):
                    i, j = np.nonzero((scores >= needed[p][part, None]) & (scores <= most[part, p, None])
                                      & (others != ids[part, None]))
                    if len(i):
                        best.add(part[i], scores[i, j], others[j])
    return found, mined


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Mine hard negatives for the anchors among labelled embeddings.

    ``is_anchor`` is a condition on ``vec_id``. ``window`` gives the least and
    greatest score of a negative in percent of its positive's; a positive with a
    negative score therefore has none. Equal scores are ordered by ``vec_id``.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    folder = fresh_dir(table.sparkSession, "candidates")
    vectors = placed_vectors(table)
    write_blocks(vectors, folder)

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = Blocks(folder), []

        def searched() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            sizes = rows["size"].to_numpy()
            for size in np.unique(sizes):
                part = rows.filter(pa.array(sizes == size))
                ids = part["vec_id"].to_numpy()
                found, mined = search_blocks(blocks, ids, part["label"].to_numpy(),
                                             matrix(part["point"], size).astype(np.float64),
                                             positives, negatives, window)
                for p, best in enumerate(mined):
                    i, k = np.nonzero(np.isfinite(best.scores))
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": ids[i], "positive_id": found.ids[i, p], "rank": (k + 1).astype(np.int32),
                        "negative_id": best.ids[i, k], "positive_score": found.scores[i, p].astype(np.int64),
                        "negative_score": best.scores[i, k].astype(np.int64)})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ANCHORS:
                yield from searched()
                held.clear()
        if held:
            yield from searched()

    anchors = vectors.where(is_anchor)
    # A search costs far more than its few bytes tell, so tasks are counted by anchors.
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-anchors.count() // ANCHORS))
    return (anchors.repartitionByRange(tasks, *ORDER).select("vec_id", "label", "point", "size")
            .mapInArrow(mine, NEGATIVES))
