"""Nearest-neighbour imputation of missing indicators.

Rules (k nearest, p columns):

* The distance between two rows uses the m columns present in both:
  ``sqrt(p / m * sum of squared differences)``; it is undefined when m = 0.
* Donors are chosen per missing cell among rows that have that column and a
  defined distance; they may be incomplete themselves. Distances use original
  values only, never filled ones.
* The fill is the plain mean of the k nearest donors (fewer if fewer exist);
  equal distances go to the earlier row in ``order``. Without donors the fill is
  the group's mean of the column; a column with no value stays null.

Exact imputation runs per entity: Spark shuffles the rows by entity and each
group (one row per period of that entity, so bounded by the calendar) is solved
with NumPy inside the task. Across entities, ``sampled_donor_impute`` uses a
bounded, hash-sampled donor set broadcast to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workspace import checkpoint_root


# Rows whose distances are held at once; with n rows in a group, a block takes about 4 kB times n.
BLOCK = 256


def _distances(X: np.ndarray, present: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Distances from each of ``rows`` to every row; infinite where no column is shared."""
    p = X.shape[1]
    total, shared = np.zeros((len(rows), len(X))), np.zeros((len(rows), len(X)))
    for c in range(p):
        diff = X[rows, c][:, None] - X[:, c]
        both = present[rows, c][:, None] & present[:, c]
        total += np.where(both, diff * diff, 0.0)
        shared += both
    with np.errstate(divide="ignore", invalid="ignore"):
        d = np.sqrt(p / shared * total)
    # A distance too large for a number is still one, unlike that to a row without a shared column.
    return np.where((shared == 0) | np.isnan(d), np.inf, np.minimum(d, np.finfo(float).max))


def _nearest_means(d: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Each row's mean over its k nearest donors, the earlier one first among equals; NaN without donors."""
    at, total, found = np.arange(len(d)), np.zeros(len(d)), np.zeros(len(d))
    for _ in range(min(k, len(values))):
        nearest = d.argmin(axis=1)
        near = np.isfinite(d[at, nearest])
        total += np.where(near, values[nearest], 0.0)
        found += near
        d[at, nearest] = np.inf
    return np.divide(total, found, out=np.full(len(d), np.nan), where=found > 0)


def knn_fill(X: np.ndarray, k: int = 2, past_only: bool = False) -> np.ndarray:
    """Fill NaN cells of ``X`` (rows in tie-break order) by the rules above.

    With ``past_only`` a row takes nothing from the rows after it, means included. All the gaps of a
    column are filled together, so the work is a few array operations a column, not some for each gap.
    """
    out = X.copy()
    present = ~np.isnan(X)
    gaps = np.flatnonzero(~present.all(axis=1))
    for start in range(0, len(gaps), BLOCK):
        rows = gaps[start : start + BLOCK]
        d = _distances(X, present, rows)
        if past_only:
            d[np.arange(len(X)) >= rows[:, None]] = np.inf
        for c in np.flatnonzero(~present[rows].all(axis=0)):
            lacking, donors = np.flatnonzero(~present[rows, c]), np.flatnonzero(present[:, c])
            if len(donors):
                filled = _nearest_means(d[np.ix_(lacking, donors)], X[donors, c], k)
                for i in np.flatnonzero(np.isnan(filled)):
                    known = X[donors[donors < rows[lacking[i]]] if past_only else donors, c]
                    filled[i] = known.mean() if len(known) else np.nan
                out[rows[lacking], c] = filled
    return out


def knn_impute(
    df: DataFrame,
    entity: Sequence[str],
    order: str,
    columns: Sequence[str],
    k: int = 2,
    carry: Sequence[str] = (),
    count_col: str = "n_imputed",
    past_only: bool = False,
) -> DataFrame:
    """Impute ``columns`` within each entity; ``carry`` columns pass through unchanged.

    With ``past_only`` a row is filled from earlier rows alone.
    Returns ``entity..., order, columns..., carry..., n_imputed``.
    """
    entity, columns, carry = list(entity), list(columns), [c for c in carry if c not in columns]
    selected = df.select(*entity, order, *[F.col(c).cast("double").alias(c) for c in columns], *carry)
    fields = [selected.schema[c] for c in [*entity, order, *columns, *carry]]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField(count_col, T.IntegerType(), False)]
    )

    def impute_group(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group[order]))
        X = np.stack([group[c].to_numpy() for c in columns]).T
        filled = knn_fill(X, k, past_only)
        counts = (np.isnan(X) & ~np.isnan(filled)).sum(axis=1)
        values = {c: pa.array(filled[:, i], from_pandas=True) for i, c in enumerate(columns)}
        kept = [values[f.name] if f.name in values else group[f.name] for f in fields]
        return pa.table([*kept, pa.array(counts, pa.int32())], names=schema.names)

    # Arrow tables pass dates and carried columns on as they are, which takes less time than the filling.
    return selected.groupBy(*entity).applyInArrow(impute_group, schema)


def sampled_donor_impute(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    k: int = 2,
    max_donors: int = 1024,
    seed: int = 0,
    count_col: str = "n_imputed",
) -> DataFrame:
    """Approximate imputation across entities from a bounded donor sample.

    A column's donors are the rows that have it with the smallest seeded hash of their key, at
    most ``max_donors`` of them, so the broadcast set has a fixed size whatever the table size.
    They may lack other columns, so a column that begins late has donors too. A missing value is
    the mean of the k nearest donors (same distance rule), or of all the column's donors if the
    row shares no column with any. Rows are filled batch by batch with NumPy, without a shuffle.
    """
    key, columns = list(key), list(columns)
    checkpoint_root(df.sparkSession)
    cast = df.select(*key, *[F.col(c).cast("double").alias(c) for c in columns]).checkpoint()
    held = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(columns)]))
    drawn = Window.partitionBy("_column").orderBy(F.xxhash64(F.lit(seed), *key), *key)
    chosen = (
        cast.withColumn("_column", F.explode(held))
        .withColumn("_rank", F.row_number().over(drawn))
        .where(F.col("_rank") <= max_donors)
        .orderBy("_column", "_rank")
        .select("_column", *columns)
        .toPandas()
    )
    of_column = [chosen.loc[chosen["_column"] == c, columns].to_numpy(dtype=float) for c in range(len(columns))]
    donors = cast.sparkSession.sparkContext.broadcast(of_column)
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in cast.schema.fields]
        + [T.StructField(count_col, T.IntegerType(), False)]
    )

    def impute_batches(batches):
        for pdf in batches:
            X = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            out = X.copy()
            for c, D in enumerate(donors.value):
                missing = np.flatnonzero(np.isnan(X[:, c]))
                # Chunks keep the (rows x donors x columns) work array small.
                for start in range(0, len(missing) if len(D) else 0, 256):
                    rows = missing[start : start + 256]
                    out[rows, c] = nearest_mean(X[rows], D, c, k)
            pdf[columns] = out
            pdf[count_col] = (np.isnan(X) & ~np.isnan(out)).sum(axis=1).astype("int32")
            yield pdf[[f.name for f in schema.fields]]

    return cast.mapInPandas(impute_batches, schema)


def nearest_mean(X: np.ndarray, D: np.ndarray, c: int, k: int) -> np.ndarray:
    """For each row of ``X``, the mean of column ``c`` over its k nearest rows of ``D``."""
    diff = X[:, None, :] - D[None, :, :]
    shared = (~np.isnan(diff)).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        d = np.where(shared > 0, np.nansum(diff * diff, axis=2) / shared, np.inf)
    nearest = np.argsort(d, axis=1, kind="stable")[:, :k]
    near = np.isfinite(np.take_along_axis(d, nearest, axis=1))
    total = np.where(near, D[nearest, c], 0.0).sum(axis=1)
    return np.where(near.any(axis=1), total / np.maximum(near.sum(axis=1), 1), D[:, c].mean())
