"""Helpers shared by the text operators: small Arrow slices and removing rows by key."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.operators.joins import broadcast_if_small
from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys that are sent to every task at most, about 16 MB of 8-byte keys.
MAX_BROADCAST_KEYS = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that only a few texts are Python objects at any time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def without_keys(df: DataFrame, dropped: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``dropped``; rows with a null key stay.

    ``dropped`` has the one column ``key`` and is computed once. A set of at most
    ``max_broadcast`` keys is sent to every task, so the wide rows of ``df`` are not
    shuffled; a larger one is joined by a shuffle.
    """
    shared_dir(df.sparkSession)
    stored = dropped.select(F.col(key).alias("_dropped_key")).distinct().checkpoint()
    keys = broadcast_if_small(stored, max_broadcast)
    return df.join(keys, df[key] == keys["_dropped_key"], "left_anti")
