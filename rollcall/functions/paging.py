"""Per-key paging on a total order.

``page`` and ``size`` select ranks ``(page - 1) * size + 1`` to
``page * size``. The rank filter is written as plain comparisons on
``row_number()``, which lets Spark insert a partial ``WindowGroupLimit``
before the shuffle: each map task keeps only the top ``page * size`` rows of
every key, so a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_page(page: int, size: int) -> None:
    if int(page) < 1 or int(size) < 1:
        raise ValueError("page and size must both be at least 1")


def page_by(df: DataFrame, keys: list[str], order: list[Column], page: int = 1, size: int = 10,
            rank_col: str = "rank") -> DataFrame:
    """Rank rows within each key by ``order`` and keep one page of ranks."""
    check_page(page, size)
    lo = (int(page) - 1) * int(size)
    hi = int(page) * int(size)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter((F.col(rank_col) > lo) & (F.col(rank_col) <= hi))
