"""Coordinate systems of layers, kept as labels in column metadata.

A label stands on the columns that hold coordinates and follows them through selects,
filters, joins and checkpoints.  Projecting a layer changes its label.  Every join by
location compares the labels of both sides first, so degrees never meet metres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEGREES = "degrees"  # longitude and latitude
PLANAR = "planar"  # metres in the plane of the homes

_KEY = "crs"


def assign(layer: DataFrame, system: str | None, *columns: str) -> DataFrame:
    """Label the coordinate ``columns`` of ``layer``; None leaves them without one."""
    for column in columns if system else ():
        layer = layer.withMetadata(column, {_KEY: system})
    return layer


def system_of(layer: DataFrame, column: str) -> str | None:
    """The label of a coordinate column, or None."""
    return layer.schema[column].metadata.get(_KEY)


def require_same(left: str | None, right: str | None) -> None:
    """Refuse to relate places of two coordinate systems."""
    if left != right:
        names = [s or "an unstated coordinate system" for s in (left, right)]
        raise ValueError(f"layers to join by location differ in coordinate system: {names[0]} and {names[1]}")


def require_unprojected(layer: DataFrame, *columns: str) -> None:
    """Refuse to project coordinates that are planar already."""
    for column in columns:
        if system_of(layer, column) == PLANAR:
            raise ValueError(f"{column} is {PLANAR} already; only {DEGREES} can be projected")
