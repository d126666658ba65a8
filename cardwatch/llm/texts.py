"""Helpers shared by the text operators: per-text work in Arrow batches,
keyed hold-out splits and results kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cardwatch.session import shared_dir

# Words are runs of anything but ASCII white space, in Java's regex syntax.
# ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so later
    steps neither recompute it nor depend on any one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for rows whose ``crc32(key as text) mod folds`` is ``fold``; a null
    key is never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_texts(rows: DataFrame, keep: list[str], text: str, added: str,
              make: Callable[[], Callable[..., Iterable[list]]], binary: bool = True,
              also: Iterable[str] = ()) -> DataFrame:
    """One output row for each row: the columns ``keep``, then the columns
    ``added`` (as DDL) worked out from the column ``text``.

    ``make`` is called once in each task. What it returns takes a list of texts
    (``bytes`` if ``binary``, else ``str``; None for null) and gives a list of
    values for each added column. The values of the columns ``also`` come as
    further lists.
    """
    source = F.col(text).cast("binary") if binary else F.col(text)
    picked = rows.select(*keep, source.alias("_text"), *also)
    fields = T.StructType.fromDDL(added).fields
    schema = T.StructType(picked.schema.fields[:len(keep)] + fields)
    names, n_kept = schema.fieldNames(), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            values = work(*[column.to_pylist() for column in batch.columns[n_kept:]])
            arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *arrays], names=names)

    return picked.mapInArrow(run, schema)
