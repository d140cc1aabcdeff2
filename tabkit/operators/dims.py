"""Report grids over code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame


def grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``right``: the cells of a report over two code lists.

    The report itself has this many rows, so the product is as large as the
    result. Spark picks the side to broadcast by its size.
    """
    return left.crossJoin(right)
