"""Whitening of embeddings: uncorrelated components of equal variance.

Centred rows form an MLlib BlockMatrix.  Its transpose times itself is the
scatter matrix, small enough for a local eigendecomposition, and its product
with the whitening matrix gives the projected rows.  Only matrices of the
vectors' width, never rows, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import stored

#: Rows and columns of a block: 4 MB for vectors of 64 components.
ROWS, COLUMNS = 8192, 1024
#: Components with a smaller share of the largest variance have none to speak of.
LEAST = 1e-12


def usable(rows: DataFrame) -> DataFrame:
    """The rows (id, vector) whose vector has no null and no non-finite component."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return rows.select("id", "vector").where(F.coalesce(sound, F.lit(False)))


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows`` stored and numbered 0, 1, 2 and so on in the column ``index``, without a shuffle."""
    marked = stored(rows.withColumn("mark", F.monotonically_increasing_id()))
    part = F.shiftright("mark", 33)
    counts = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))  # a row per partition
    place = F.col("start") + F.col("mark") - F.shiftleft(F.col("part"), 33)
    return marked.withColumn("part", part).join(F.broadcast(starts), "part").select(place.alias("index"), *rows.columns)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    PySpark's ``multiply`` would bring all rows into the one task of the small
    result, so this calls the form that splits the long side.
    """
    blocks = matrix.numRowBlocks
    splits = max(min(blocks, 64), blocks // 8)
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _block_rows(block: tuple[tuple[int, int], Matrix], height: int) -> Iterator[tuple[int, list[float]]]:
    """The rows of a block with their index; ``height`` is the usual number of rows in a block."""
    (number, _), values = block
    for place, row in enumerate(values.toArray()):
        yield number * height + place, row.tolist()


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``rows`` (id, vector: numbers) by their own mean and covariance.

    Returns a row per usable row and component: id, component (from 1, by
    falling variance), n (rows fitted), deviation (squared distance from the
    mean times n squared, exact for whole numbers, null beyond the range of the
    type), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the result is from the identity).

    Rows with a null vector or a null or non-finite component are left out, rows
    that share an id stay apart, and shorter vectors end in zeros.  A component
    without variance is left out, so equal rows alone give no result.
    """
    spark = rows.sparkSession
    schema = "id {}, component int, n long, deviation {}, whitened double, explained double, identity_error double"
    sound = stored(usable(rows))
    kind = sound.schema["vector"].dataType.elementType.simpleString()
    schema = schema.format(sound.schema["id"].dataType.simpleString(), kind)
    sums = sound.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at").collect()
    if not sums:
        return spark.createDataFrame([], schema)
    n, width = sound.count(), len(sums)

    total = F.array(*[F.lit(r["sum"]) for r in sums])
    off = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda at: n * F.coalesce(F.get("vector", at), F.lit(0).cast(kind)) - F.get(total, at))
    squares = F.aggregate("off", F.lit(0).cast(kind), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    centred = _indexed(sound.select("id", off.alias("off"))).select("index", "id", squares.alias("deviation"), F.transform("off", lambda x: x / n).alias("centred"))
    vectors = MLUtils.convertVectorColumnsFromML(centred.select("index", array_to_vector("centred").alias("vector")), "vector")
    matrix = IndexedRowMatrix(vectors, n, width).toBlockMatrix(ROWS, COLUMNS)

    variances, directions = np.linalg.eigh(_scatter(matrix) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    count = min(components, int((variances > LEAST * max(variances[0], 0)).sum()))
    if not count:
        return spark.createDataFrame([], schema)
    whitening = (directions[:, :count] / np.sqrt(variances[:count])).tolist()
    small = IndexedRowMatrix(spark.sparkContext.parallelize(list(enumerate(whitening)), 1), width, count).toBlockMatrix(COLUMNS, COLUMNS)
    projected = matrix.multiply(small)
    error = float(np.abs(_scatter(projected) / n - np.eye(count)).max())

    height = matrix.rowsPerBlock
    values = projected.blocks.flatMap(lambda block: _block_rows(block, height)).toDF("index long, whitened array<double>")
    shares = F.array(*[F.lit(float(v / variances.sum())) for v in variances[:count]])
    joined = centred.select("index", "id", "deviation").join(values, "index")
    return joined.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
