"""Reports kept current from the interaction stream.

Each job bounds its state with a watermark of ``delay`` on event time: rows
further behind may be dropped, every other row counts. Counts are written as
update logs (see ``runner``) so the final value of every key can be read back
after the stream drains, including windows still open.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from civicops.functions.times import utc_date
from civicops.operators.security import admit, key_runs, rate_limit

# Helpers in this module run inside Python workers; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_action_counts(events: DataFrame, delay: str = "1 day") -> DataFrame:
    """Events per action and UTC day; redelivered copies (same event id) count once."""
    dedup = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    counts = dedup.groupBy("action", F.window("event_time", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("num"))
    return counts.select("action", utc_date(F.col("w.start")).alias("day"), "num")


def daily_unique_views(events: DataFrame, delay: str = "1 day") -> DataFrame:
    """Distinct viewing sessions per post and UTC day.

    A session may view a post again until the day ends, so sessions are remembered
    for a day at least, also with a shorter ``delay``.
    """
    delay = max(delay, "1 day", key=pd.Timedelta)
    views = (events.where((F.col("action") == "view") & (F.col("target_type") == "post"))
             .withColumn("day", utc_date("event_time")).withWatermark("event_time", delay))
    firsts = views.dropDuplicatesWithinWatermark(["target_id", "day", "session_id"])
    counts = firsts.groupBy(F.col("target_id").alias("post_id"), F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("sessions"))
    return counts.select("post_id", utc_date(F.col("w.start")).alias("day"), "sessions")


DECISION_SCHEMA = "event_id long, user_id string, micros long, accepted boolean"
#: Users share state by groups, so that a call to the state store serves many users. Stored with a stream's state: never change it for one that resumes.
USER_GROUPS = 1024
#: Events wait in slots of this part of the delay.
SLOTS_PER_DELAY = 60


class RateLimiter(StatefulProcessor):
    """Decides the events of a group of users slot by slot, once no earlier ones can still arrive.

    That is so when the watermark has passed a slot, or when the group itself has an event more than ``delay``
    after it: whatever still arrives for the slot then is late and left out. Events that arrive in such a
    slot are decided at once and never stored.

    ``waiting`` holds the others. Each batch adds its own part to a slot, so events that wait already are not rewritten.
    ``progress`` holds the time up to which all is decided, the next timer, and the number of parts of each slot.
    ``accepted`` holds the times accepted last, user by user, if they count for events still to come.
    All times are in microseconds.
    """

    def __init__(self, seconds: float, limit: int, delay: int):
        self.window, self.limit, self.delay = int(seconds * 1_000_000), limit, delay
        self.width = max(delay // SLOTS_PER_DELAY // 1000, 1) * 1000  # timers are set in milliseconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "slot long, part int", "users array<string>, ids array<long>, times array<long>")
        self.progress = handle.getValueState("progress", "decided long, timer long, slots array<long>, parts array<int>")
        self.accepted = handle.getValueState("accepted", "users array<string>, times array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat([pdf[["event_id", "user_id", "micros"]] for pdf in rows], ignore_index=True)
        return self.advance(events, max(int(events["micros"].max()) - self.delay, timerValues.getCurrentWatermarkInMs() * 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self.advance(None, timerValues.getCurrentWatermarkInMs() * 1000)

    def advance(self, events: pd.DataFrame | None, settled: int) -> Iterator[pd.DataFrame]:
        """Decide all slots that end by ``settled`` and let the other events wait."""
        progress = self.progress.get()
        if progress is None and events is None:
            return
        decided, timer, slots, parts = progress or (None, None, [], [])
        parts = dict(zip(slots, parts))
        upto = settled // self.width * self.width
        if decided is not None:
            upto = max(upto, decided)
        due = []
        if events is not None:
            if decided is not None:  # an earlier event is late, or a copy of one that is decided
                events = events[events["micros"] >= decided]
            due.append(events[events["micros"] < upto])
            self.keep(events[events["micros"] >= upto], parts)
        for slot in [s for s in parts if s < upto]:
            for part in range(parts.pop(slot)):
                users, ids, times = self.waiting.getValue((slot, part))
                self.waiting.removeKey((slot, part))
                due.append(pd.DataFrame({"event_id": ids, "user_id": users, "micros": times}))
        held = self.accepted.get() if progress else None
        latest: dict[str, list[int]] = {}
        for user, time in zip(*held or ((), ())):
            latest.setdefault(user, []).append(time)
        if any(map(len, due)):
            yield self.decide(pd.concat(due, ignore_index=True), latest)
        latest = {user: times for user, times in latest.items() if times and times[-1] + self.window > upto}
        if latest:
            self.accepted.update(([u for u, times in latest.items() for _ in times], [t for times in latest.values() for t in times]))
        elif held:
            self.accepted.clear()
        if not parts and not latest:
            self.progress.clear()
            return
        # The end of the first slot that waits, or else of the one in which the last accepted time stops counting.
        first = min(parts) if parts else max(times[-1] for times in latest.values()) + self.window
        due_at = first // self.width * self.width + self.width
        if due_at != timer:
            self.handle.registerTimer(due_at // 1000)
        self.progress.update((upto, due_at, list(parts), list(parts.values())))

    def keep(self, events: pd.DataFrame, parts: dict[int, int]) -> None:
        """Store events that must wait as a new part of each of their slots."""
        events = events.drop_duplicates("event_id").assign(slot=lambda e: e["micros"] // self.width * self.width).sort_values("slot", kind="stable")
        users, ids, times = (events[c].tolist() for c in ("user_id", "event_id", "micros"))
        for slot, a, b in key_runs(events, "slot"):
            slot = int(slot)
            self.waiting.updateValue((slot, parts.get(slot, 0)), (users[a:b], ids[a:b], times[a:b]))
            parts[slot] = parts.get(slot, 0) + 1

    def decide(self, events: pd.DataFrame, latest: dict[str, list[int]]) -> pd.DataFrame:
        """Decisions on events, redelivered ones once; ``latest``, the times accepted last of each user, is brought up to date."""
        events = events.drop_duplicates("event_id").sort_values(["user_id", "micros", "event_id"], ignore_index=True)
        times, accepted = events["micros"].tolist(), np.zeros(len(events), bool)
        for user, a, b in key_runs(events, "user_id"):
            taken, latest[user] = admit(times[a:b], latest.get(user, []), self.window, self.limit)
            accepted[[a + i for i in taken]] = True
        return events.assign(accepted=accepted)

    def close(self) -> None:
        pass


def stream_rate_limit(events: DataFrame, seconds: float = 30, limit: int = 3, delay: str = "1 day") -> DataFrame:
    """Accepted-events rate limit per user on a stream, with the decisions of the batch rule.

    Each event is decided once, when no earlier one can still arrive. ``waiting_decisions``
    gives those that still wait when a stream stops. State needs the RocksDB store.
    """
    micros = events.sparkSession.sql("SELECT unix_micros(timestamp_micros(0) + CAST(:delay AS INTERVAL))", args={"delay": delay}).first()[0]
    likes = (events.where((F.col("action") == "like") & F.col("user_id").isNotNull())
             .select("event_id", "user_id", "event_time", F.unix_micros("event_time").alias("micros"),
                     F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users")).withWatermark("event_time", delay))
    decisions = likes.groupBy("users").transformWithStateInPandas(RateLimiter(seconds, limit, micros), DECISION_SCHEMA, "Append", "eventTime")
    return decisions.select("event_id", "user_id", F.timestamp_micros("micros").alias("event_time"), "accepted")


def waiting_decisions(spark: SparkSession, checkpoint: str, seconds: float = 30, limit: int = 3) -> DataFrame:
    """Decisions on the events that wait in a stopped stream's state, as if no earlier ones came any more.

    The latest accepted times of the same users are decided with them: each was accepted
    before, so it is again.
    """
    def state(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    waiting = state("waiting").select(F.explode(F.arrays_zip("user_map_value.users", "user_map_value.ids", "user_map_value.times")).alias("e"))
    waiting = (waiting.select(F.col("e.ids").alias("event_id"), F.col("e.users").alias("user_id"), F.timestamp_micros("e.times").alias("event_time"))
               .dropDuplicates(["event_id"]))  # redelivered in different batches
    before = (state("accepted").select(F.explode(F.arrays_zip("value.users", "value.times")).alias("e"))
              .select(F.lit(None).cast("long").alias("event_id"), F.col("e.users").alias("user_id"), F.timestamp_micros("e.times").alias("event_time"))
              .join(waiting.select("user_id").distinct(), "user_id", "left_semi"))
    both = waiting.unionByName(before)
    return rate_limit(both, "user_id", "event_time", "event_id", seconds, limit).where(F.col("event_id").isNotNull())
