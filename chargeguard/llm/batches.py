"""Per-text work in Python workers, on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargeguard.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Texts that are Python strings at the same time.
AT_ONCE = 512


def map_texts(
    rows: DataFrame,
    text_col: str,
    keep: Sequence[str],
    prepare: Callable[[], Callable[[list[str]], dict[str, list]]],
    result: str,
) -> DataFrame:
    """The columns ``keep`` of each row beside what a function finds in its text.

    ``prepare`` runs once a task and returns the function; that takes a list of
    texts, null as empty, and returns the columns of the DDL schema ``result``.
    """
    kept = StructType([rows.schema[c] for c in keep])
    found = StructType.fromDDL(result)
    schema = to_arrow_schema(StructType(kept.fields + found.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for whole in batches:
            for at in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(at, AT_ONCE)
                columns = work([t or "" for t in batch.column(0).to_pylist()])
                new = [pa.array(columns[f.name], schema.field(f.name).type) for f in found.fields]
                old = [c.cast(f.type) for c, f in zip(batch.columns[1:], schema)]
                yield pa.RecordBatch.from_arrays(old + new, schema=schema)

    texts = rows.select(F.col(text_col).alias("_text"), *keep)
    return texts.mapInArrow(run, StructType(kept.fields + found.fields))
