"""A chain of user steps over records: each step turns one record into zero or more.

A step is a function from a DataFrame to a DataFrame, applied with
``DataFrame.transform``; a record-to-records step is usually a ``select`` of
an array of output rows followed by ``explode`` (an empty array drops the
record).  The optional end-of-input step sees everything the chain produced
and may add rows, as the transform's end-of-run re-issue does.

User code that no Column expression can state is a class (:func:`python_step`) with its
own end-of-input method.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

Step = Callable[[DataFrame], DataFrame]


def run_chain(records: DataFrame, steps: Sequence[Step], finish: Step | None = None) -> DataFrame:
    """Apply ``steps`` in order; then append what ``finish`` makes of the result."""
    out = records
    for step in steps:
        out = out.transform(step)
    if finish is not None:
        out = out.unionByName(out.transform(finish))
    return out


def explode_step(outputs: Callable[[], Column], keep: Sequence[str]) -> Step:
    """A step that replaces each record by the rows of the array ``outputs()`` (zero or more)."""
    def step(df: DataFrame) -> DataFrame:
        return df.select(*keep, F.explode(outputs()).alias("_out")).select(*keep, "_out.*")
    return step


def python_step(processor: type, schema: str, by: Sequence[str], order: Sequence[str]) -> Step:
    """A step of plain Python code that sees the records of one key in order.

    ``processor`` is a table function's class: each key gets a new instance, ``eval(record)``
    yields zero or more rows of ``schema``, and ``terminate()``, if there is one, yields more
    when the key's records have ended.  Records stream through it, so memory holds what the
    instance keeps; one key is the work of one task.
    """
    def step(df: DataFrame) -> DataFrame:
        return udtf(processor, returnType=schema)(df.asTable().partitionBy(*by).orderBy(*order))
    return step
