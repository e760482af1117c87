"""Secret scanning of every historical version of a text, with a ledger of what was scanned.

A version is addressed by the hash of its content (its blob). The ledger keeps the
findings per blob and rule version, so a run scans only pairs it has not seen, and
the findings are joined back to all versions that have the blob.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices, without_keys

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the match's ``group`` must be."""

    kind: str
    pattern: str
    group: int
    min_chars: int
    ignore_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Whole runs of hex digits; shorter ones are in every other word, so the pattern itself sets the least length.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Change this when ``RULES`` change: all blobs are then scanned anew.
RULES_VERSION = "1"
#: Known blobs that are sent to every task at most, about 20 MB of their hashes and paths.
MAX_BROADCAST_BLOBS = 200_000
SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"
LEDGER = f"rules string, blob string, spans {SPANS}"


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[dict]:
    """Spans of all secrets by start, then by the order of the rules; ends are exclusive."""
    found = []
    for kind, rule in enumerate(rules):
        flags = re.ASCII | re.IGNORECASE if rule.ignore_case else re.ASCII
        found += [(m.start(), kind, m.end()) for m in re.finditer(rule.pattern, text, flags)
                  if m.end(rule.group) - m.start(rule.group) >= rule.min_chars]
    return [dict(zip(("start", "kind", "end"), f)) for f in sorted(found)]


def scan_versions(versions: DataFrame, ledger_dir: str, path_col: str = "path", text_col: str = "text",
                  rules: Sequence[Rule] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """One row per version: ``path, blob`` and its ``spans`` (start, number of the rule, end), in characters.

    ``ledger_dir`` is a shared folder; it is created by the first run, and each run
    adds the blobs that it scanned under ``rules_version``. A null text is an empty
    one. A path may have many versions and rows may repeat; each row is returned.
    """
    spark = versions.sparkSession
    rows = versions.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)

    def ledger() -> DataFrame:
        return (spark.read.schema(LEDGER).parquet(ledger_dir).where(F.col("rules") == rules_version)
                .select(F.col("blob").alias("known"), "spans"))

    # Of the versions with one blob, that with the first path is read. The others, and known blobs, are left out
    # by key: these are the fewer rows, so the texts themselves mostly stay where they are.
    paths = rows.select("path", "blob")
    # What is grouped by blob meets the versions on the reversed hash: both sides then shuffle anew, so adaptive
    # execution can split a blob with very many versions.
    readers = (paths.groupBy(F.col("blob").alias("of")).agg(F.min("path").alias("reader"))
               .join(ledger().select("known").distinct(), F.col("of") == F.col("known"), "left")
               .select(F.reverse("of").alias("of"), "reader", F.col("known").isNotNull().alias("scanned")))
    seen = (paths.join(readers, F.reverse("blob") == F.col("of"))
            .where(~F.col("path").eqNullSafe(F.col("reader")) | F.col("scanned")))
    key = F.concat_ws(" ", "blob", F.col("path").cast("string"))
    unseen = without_keys(rows.select(key.alias("key"), "blob", "text"), seen.select(key.alias("key")), "key", MAX_BROADCAST_BLOBS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
        for part in slices(batches):
            found = [find_secrets(t, rules) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, span)], ["blob", "spans"])

    (unseen.select("blob", "text").mapInArrow(run, f"blob string, spans {SPANS}")
     .select(F.lit(rules_version).alias("rules"), "blob", "spans").write.mode("append").parquet(ledger_dir))
    found = ledger().where(F.size("spans") > 0).dropDuplicates(["known"]).select(F.reverse("known").alias("known"), "spans")
    return (paths.join(found, F.reverse("blob") == F.col("known"), "left")
            .select("path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))
