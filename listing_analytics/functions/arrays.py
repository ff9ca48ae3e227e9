"""Turning array columns into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_present(df: DataFrame, array: Column, alias: str, *keep, position: str | None = None) -> DataFrame:
    """One row per non-NULL element of ``array`` (with its 0-based position
    as ``position`` when asked), keeping the ``keep`` columns.

    For arrays without NULL elements this returns exactly the rows of
    ``explode``.  It is written with ``explode_outer`` and a filter because
    for ``explode`` Catalyst infers a ``size(array) > 0`` filter and pushes it
    down to the scan with the whole array expression copied into it, so an
    expensive array (tokenizing, pairing) would be computed again, before any
    repartition that spreads the work over the cores.
    """
    if position is None:
        rows = df.select(*keep, F.explode_outer(array).alias(alias))
    else:
        rows = df.select(*keep, F.posexplode_outer(array).alias(position, alias))
    return rows.where(F.col(alias).isNotNull())
