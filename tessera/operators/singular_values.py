"""The largest singular values of a sparse matrix by block subspace iteration.

A thin block of vectors is multiplied by ``A`` and its transpose until it spans the leading singular
directions. The matrix is packed once into blocks of cells, and the vectors into matching stretches, so a
product is a join of few rows with NumPy inside. Only matrices as wide as the block reach Spark's driver: one
triangular factor per task, which gives the next orthonormal block, and the projection of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.matrix import distinct_cells
from tessera.session import discard, materialize, materialize_at, ship_package

#: Rows and columns of a packed block, which bound its cells.
BLOCK_ROWS, BLOCK_COLUMNS = 1024, 4096
_VECTORS = "block bigint, x binary"


def pack_cells(cells: DataFrame) -> DataFrame:
    """``(row_block, column_block, i, j, v)``: the nonzero cells of each block, with places inside it."""
    listed = distinct_cells(cells).where((F.col("v") != 0) & ~F.isnan("v"))

    def pack(table: pa.Table) -> pa.Table:
        binary = {c: pa.array([table.column(c).to_numpy().tobytes()], pa.binary()) for c in "ijv"}
        return pa.table({c: table.column(c).slice(0, 1) for c in ("row_block", "column_block")} | binary)

    placed = listed.select(F.floor(F.col("i") / BLOCK_ROWS).alias("row_block"), F.floor(F.col("j") / BLOCK_COLUMNS).alias("column_block"),
                           F.pmod("i", F.lit(BLOCK_ROWS)).cast("int").alias("i"), F.pmod("j", F.lit(BLOCK_COLUMNS)).cast("int").alias("j"), "v")
    return placed.groupBy("row_block", "column_block").applyInArrow(
        pack, "row_block bigint, column_block bigint, i binary, j binary, v binary")


def _multiply(blocks: DataFrame, vectors: DataFrame, width: int, turn: np.ndarray, transposed: bool) -> DataFrame:
    """``(block, x)``: parts of ``A @ (vectors @ turn)``, or of the transpose's product, to be added up by block."""
    side, other = ("row_block", "column_block") if transposed else ("column_block", "row_block")
    rows = BLOCK_COLUMNS if transposed else BLOCK_ROWS

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for i, j, v, x in zip(*(c.to_pylist() for c in batch.columns[1:])):
                i, j, v = np.frombuffer(i, np.int32), np.frombuffer(j, np.int32), np.frombuffer(v)
                source, target = (i, j) if transposed else (j, i)
                x = np.frombuffer(x).reshape(-1, width) @ turn
                done.append(np.stack([np.bincount(target, v * c[source], rows) for c in x.T], axis=1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(done, pa.binary())], names=["block", "x"])

    joined = blocks.join(vectors.withColumnRenamed("block", side), side)
    return joined.select(F.col(other).alias("block"), "i", "j", "v", "x").mapInArrow(parts, _VECTORS)


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in table.column("x"))
    return pa.table({"block": table.column("block").slice(0, 1), "x": pa.array([total.tobytes()], pa.binary())})


def _gather(rows: DataFrame, *widths: int, fold: Callable) -> list[np.ndarray]:
    """Fold the vectors in the columns of ``rows`` within each task; returns every task's result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                state = fold(state, *(np.frombuffer(x).reshape(-1, w) for x, w in zip(row, widths)))
        yield pa.RecordBatch.from_arrays([pa.array([] if state is None else [state.tobytes()], pa.binary())], names=["x"])

    return [np.frombuffer(r.x) for r in rows.mapInArrow(run, "x binary").collect()]


def _triangle(state: np.ndarray | None, x: np.ndarray) -> np.ndarray:
    """The triangular factor of all rows so far."""
    return np.linalg.qr(x if state is None else np.vstack([state, x]), mode="r")


def _project(state: np.ndarray | None, x: np.ndarray, z: np.ndarray) -> np.ndarray:
    return x.T @ z if state is None else state + x.T @ z


def singular_values(cells: DataFrame, k: int, extra: int = 20, tolerance: float = 1e-3, seed: int = 17) -> list[float]:
    """The ``k`` largest singular values above 0, counted with multiplicity, largest first.

    The block holds ``extra`` more vectors than asked for. The iteration ends when every squared value is
    known to lie within ``tolerance`` (relative) of a true one, which is half of that for the value itself. Values below a
    millionth of the largest are taken for 0.
    """
    ship_package(cells.sparkSession)
    blocks = materialize(pack_cells(cells), "packed-cells")
    width = k + extra

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [np.random.default_rng([seed, b]).standard_normal((BLOCK_COLUMNS, width)).tobytes() for b in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(drawn, pa.binary())], names=["block", "x"])

    vectors, path = materialize_at(blocks.select("column_block").distinct().mapInArrow(start, _VECTORS), "vectors")
    turn, orthonormal, found = np.eye(width), False, []
    while True:
        images = _multiply(blocks, vectors, width, turn, transposed=False).groupBy("block").applyInArrow(_add, _VECTORS)
        columns = turn.shape[1]
        back = _multiply(blocks, images, columns, np.eye(columns), transposed=True).groupBy("block").applyInArrow(_add, _VECTORS)
        product, product_path = materialize_at(back, "vectors")
        factors = _gather(product.select("x"), columns, fold=_triangle)
        if not factors:
            break
        factor = np.linalg.qr(np.vstack([f.reshape(-1, columns) for f in factors]), mode="r")
        if orthonormal:
            both = vectors.join(product.withColumnRenamed("x", "z"), "block").select("x", "z")
            inner = turn.T @ sum(p.reshape(width, columns) for p in _gather(both, width, columns, fold=_project))
            squares, directions = np.linalg.eigh((inner + inner.T) / 2)
            squares, directions = squares[::-1][:k], directions[:, ::-1][:, :k]
            present = squares > 1e-12 * squares[0]
            missed = np.maximum(((factor @ directions) ** 2).sum(axis=0) - squares ** 2, 0) ** 0.5
            found = np.sqrt(squares[present]).tolist()
            if (missed[present] <= tolerance * squares[present]).all():
                break
        _, sizes, directions = np.linalg.svd(factor)
        kept = sizes > 1e-13 * sizes[0]
        turn, orthonormal, width = directions[kept].T / sizes[kept], True, columns
        discard(cells.sparkSession, path)
        vectors, path = product, product_path
    return found
