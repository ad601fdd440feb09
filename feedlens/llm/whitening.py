"""Whitens embeddings: uncorrelated components of unit variance, by falling share of the variance.

Every partition follows the spectrum of its vectors' scatter matrix as they come in, and
the partitions' spectra are combined in groups until one is left. Rounding errors
of that long chain are then removed in one more pass over the data: the covariance
is measured in the basis found, and its small eigenproblem gives the final components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.spectrum import Spectrum
from feedlens.llm.workspace import Workspace

_STATE = "n long, mean array<double>, spread array<double>, basis array<double>, sums array<long>"


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``(x - mean) @ components / sqrt(variances)``.

    ``sums`` are the exact sums of the ``n`` fitted vectors, ``total`` is their
    whole variance. Components without variance are left out.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def first(self, count: int) -> Whitening:
        """The same with the ``count`` components of largest variance."""
        return replace(self, components=self.components[:, :count], variances=self.variances[:count])

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        whole, part = np.divmod(self.sums, self.n)
        return (x - whole) * self.n - part

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows of ``x``, integers as they were fitted."""
        return self.deviations(x) / self.n @ (self.components / np.sqrt(self.variances))


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _state(spectrum: Spectrum, sums: np.ndarray) -> pa.RecordBatch:
    row = {"n": spectrum.n, "mean": spectrum.mean, "spread": spectrum.values, "basis": spectrum.vectors.ravel(), "sums": sums}
    return pa.RecordBatch.from_arrays([pa.array([v if isinstance(v, int) else v.tolist()]) for v in row.values()], names=list(row))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors; none for an empty partition."""
    spectrum = sums = None
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch)
        if spectrum is None:
            spectrum, sums, origin = Spectrum(x.shape[1]), np.zeros(x.shape[1], np.int64), x[0].copy()
        sums += x.sum(axis=0)
        for row in (x - origin).astype(float):
            spectrum.add(row)
    if spectrum is not None:
        spectrum.mean += origin
        yield _state(spectrum, sums)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum of all those in a partition."""
    whole = sums = None
    for batch in batches:
        for row in batch.to_pylist():
            part = Spectrum(len(row["mean"]))
            part.n, part.mean, part.values = row["n"], np.array(row["mean"]), np.array(row["spread"])
            part.vectors = np.array(row["basis"]).reshape(len(row["mean"]), -1)
            if whole is None:
                whole, sums = part, np.array(row["sums"], np.int64)
            else:
                whole.merge(part)
                sums += np.array(row["sums"], np.int64)
    if whole is not None:
        yield _state(whole, sums)


def covariance(vectors: DataFrame, fitted: Whitening) -> np.ndarray:
    """The covariance of whitened ``vectors`` (column ``x``), from sums that each partition makes on its own."""
    size = len(fitted.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            y = fitted.apply(_matrix(batch)) if batch.num_rows else np.zeros((0, size))
            products += y.T @ y
            sums += y.sum(axis=0)
        values = np.append(products.ravel(), sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    rows = np.array([r["value"] for r in sorted(cells.collect())])
    mean = rows[size * size:] / fitted.n
    return rows[:size * size].reshape(size, size) / fitted.n - np.outer(mean, mean)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of whitened ``vectors`` is from the identity, in its worst entry."""
    if not len(fitted.variances):
        return 0.0
    return float(np.abs(covariance(vectors, fitted) - np.eye(len(fitted.variances))).max())


def fit(vectors: DataFrame, fan_in: int = 16) -> Whitening:
    """Learn the whitening of all ``vectors`` (integers in the array ``x``, all of one length).

    ``fan_in`` partial spectra are combined by one task. What reaches the driver
    depends on the vectors' length alone. Without rows there are no components.
    """
    space = Workspace(vectors.sparkSession, "spectrum")
    states = space.save(vectors.select("x").mapInArrow(_follow, _STATE), "0")
    count = states.count()
    for k in range(1, 64):
        if count <= 1:
            break
        tasks = -(-count // fan_in)
        states = space.save(states.repartition(tasks).mapInArrow(_combine, _STATE), str(k))
        count = states.count()
    row = states.first()
    if row is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, sums = len(row["mean"]), np.array(row["sums"], np.int64)
    basis = np.array(row["basis"]).reshape(size, size)
    measured = covariance(vectors, Whitening(row["n"], sums, basis, np.ones(size), 1.0))
    variances, turn = np.linalg.eigh((measured + measured.T) / 2)
    total = float(np.trace(measured))
    order = [i for i in np.argsort(-variances) if variances[i] > total * size * np.finfo(float).eps]
    return Whitening(row["n"], sums, basis @ turn[:, order], variances[order], total)


def whole_numbers(embeddings: DataFrame, key: str, column: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``key`` and the vectors of ``column`` as integers ``x``: ``floor(scale * entry) + offset``.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out.
    """
    clean = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entries = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return embeddings.where(clean & (F.size(column) > 0)).select(key, entries.alias("x"))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with their ``deviation`` and the array ``whitened`` in place of ``x``.

    ``deviation`` is the exact sum of ``(n * x - sum of all x)`` squared; null where a long can't hold it.
    """
    kept = vectors.drop("x")
    names = [*kept.columns, "deviation", "whitened"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            away = fitted.deviations(x)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((away ** 2).sum(axis=1), mask=~fits)
            whitened = pa.array(list(fitted.apply(x)), pa.list_(pa.float64()))
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "x"]
            yield pa.RecordBatch.from_arrays([*columns, deviation, whitened], names=names)

    schema = T.StructType([*kept.schema.fields, T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.mapInArrow(apply, schema)
