"""Numpy columns dealt to buckets by key, and keys that very many texts share.

``deal`` turns arrays into one row per bucket with a list per column, so that millions of small
records cross a shuffle as a few thousand rows and arrive as arrays.  ``frequent_keys`` finds the
most common keys of a table; the list has a fixed largest size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.words import WordBlock, text_blocks, text_column

WORDS_PER_BUCKET = 100_000


def deal(columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``columns`` maps a name to (bucket of each value, values); order within a bucket is kept."""
    buckets = {id(bucket): bucket for bucket, _ in columns.values()}  # columns often share theirs
    orders = {key: np.argsort(bucket, kind="stable") for key, bucket in buckets.items()}
    ordered = {key: bucket[orders[key]] for key, bucket in buckets.items()}
    used = np.unique(np.concatenate([x[np.append(True, x[1:] != x[:-1])[:len(x)]] for x in ordered.values()]))
    arrays = [pa.array(used, pa.int64())]
    for bucket, values in columns.values():
        order, ends = orders[id(bucket)], np.searchsorted(ordered[id(bucket)], used, "right")
        arrays.append(pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), pa.array(values[order])).cast(pa.list_(pa.from_numpy_dtype(values.dtype))))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def dealt(table: pa.Table, name: str) -> np.ndarray:
    """All values of a dealt column of one or more buckets."""
    return pa.concat_arrays([pa.array([], table[name].type), *table[name].chunks]).flatten().to_numpy(zero_copy_only=False)


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def frequent_keys(documents: DataFrame, keys_of: Callable[[WordBlock], np.ndarray], at_least: int, most: int, lower: bool = False) -> tuple[int, np.ndarray]:
    """Number of words of all texts, and the (at most ``most``) commonest keys in ascending order.

    A key counts in every Arrow batch that has it more than once, so the count is a lower
    bound; it only serves to spread work.
    """

    def count(batches):
        for batch in batches:
            texts = text_column(batch.column(0))
            n_words, found = 0, []
            for a, b in text_blocks(texts):
                block = WordBlock(texts.slice(a, b - a), lower=lower)
                n_words += len(block)
                found.append(keys_of(block))
            keys, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            some = times > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(keys[some].view(np.int64), 0), mask=np.append(np.zeros(some.sum(), bool), True)),
                 pa.array(np.append(times[some], n_words).astype(np.int64))], names=["key", "n"])

    rows = (documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("key").isNull() | (F.col("n") >= at_least)).orderBy(F.col("key").isNotNull(), F.desc("n"), "key").limit(most + 1).toArrow())
    if not len(rows):
        return 0, np.zeros(0, np.uint64)
    return rows["n"][0].as_py(), np.sort(rows["key"].slice(1).to_numpy().astype(np.int64).view(np.uint64))
