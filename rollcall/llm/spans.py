"""Byte spans of texts: keep those whose content recurs, and cut spans out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import batch_texts


def recurring(rows: DataFrame, key: str, *measures: Column) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with ``measures`` of all rows of the key.

    Keys are counted within each task first; the rows themselves are joined,
    never grouped, so one key may hold any share of them.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("copies"), *measures).where("copies > 1")
    return rows.join(counts, key)


CUT = "struct<kept:binary,n_removed:long,n_spans:long>"


def cut(text: Column, spans: Column) -> Column:
    """The bytes of a text outside ``spans``, an array of (start, end) in bytes.

    Also the number of bytes removed and of the longest runs that they form.
    Spans may overlap; null spans remove nothing and a null text is empty.
    """

    @F.arrow_udf(CUT)
    def remove(column: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = batch_texts(column)
        kept, removed, runs = [], [], []
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = data[a:b]
            if spans[row].is_valid and len(spans[row].values):
                start, end = (spans[row].values.field(k).to_numpy() for k in (0, 1))
                change = np.bincount(start, minlength=len(own) + 1) - np.bincount(end, minlength=len(own) + 1)
                inside = np.cumsum(change)[:-1] > 0
                removed.append(int(inside.sum()))
                runs.append(int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum()))
                own = own[~inside]
            else:
                removed.append(0)
                runs.append(0)
            kept.append(own.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["kept", "n_removed", "n_spans"],
        )

    return remove(text, spans)
