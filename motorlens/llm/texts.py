"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.session import new_work_dir

#: Rows of text that a task holds in Python at a time.
ROWS = 256


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, NULL texts as empty ones."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_texts(frame: DataFrame, rows_of: Callable[[dict], Iterator[dict] | list[dict]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to slices of few rows, given and returned as columns of Python values."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for out in rows_of(batch.slice(start, ROWS).to_pydict()):
                    yield pa.RecordBatch.from_pydict(out, schema=target)

    return frame.mapInArrow(run, schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no recomputation."""
    folder = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def hashes(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each item, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def rolling(codes: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """From every place on, a 64-bit hash of ``length`` codes that lie ``stride`` apart, put together from runs half as long."""
    out, depth = codes[: len(codes) if len(codes) > (length - 1) * stride else 0], 1
    while depth < length and len(out):
        step = min(depth, length - depth)
        out = (out[: -step * stride] * np.uint64(0x9E3779B97F4A7C15)) ^ out[step * stride :]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        depth += step
    return out
