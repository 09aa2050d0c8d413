"""The diagnosis as a Structured Streaming job.

The cascade cannot be one streaming plan: Spark rejects exact distinct counts,
anti joins against a stream and analytic windows on streams. The job is
therefore split the way a micro-batch pipeline is:

1. The streaming plan reads both topics as they come, in any order, and with them a clock.
2. ``foreachBatch`` lands each micro-batch's messages in a table partitioned by
   hour and batch id (rewriting a replayed batch replaces exactly its files),
   then advances two cursors kept in a small progress table:

   * ticks that lie a set delay behind the clock, or without one behind the newest message
     of both logs, are *closed* (and closed again if messages for them turn up later):
     they are correlated with the inventory, re-read in this micro-batch, and
     their joined rows and per-tick partials are written, replacing those
     ticks;
   * verdicts are computed for closed ticks, from the ``W + 2M - 3`` ticks of stored
     partials before them, and stored with the alerts they raise and clear. The four alert
     tables are replaced with the newest tick's alerts and a preview is printed.

With a clock, time passes without messages: in a total outage alerts still clear once the
rows behind them have left the windows. Without one, as when old logs are read again, verdicts
end on the last tick with usable rows.

Every write replaces what a replay of the same micro-batch would write, and the
progress row is written last, so a batch that fails half-way is simply redone.
A restart resumes from the checkpointed offsets, and the window history comes
back from the stored partials, not from memory. A micro-batch only opens the folders of the
hours it needs; finished hours are packed. ``flush`` closes the remaining
ticks once the input has been read to its end.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.functions.fields import TICK_MS, epoch_ms, tick_of
from faultline.operators.alerts import preview, transitions
from faultline.operators.cascade import CascadeConfig, diagnose_partials, partials_from_detail
from faultline.operators.correlate import correlate_rows
from faultline.sinks.history import HOUR, MinuteTable, exists, hour_folders
from faultline.sinks.tables import (
    ALERTS,
    CHANGES,
    CLOSINGS,
    DETAIL,
    PARTIALS,
    VERDICTS,
    minute_table,
    replace_alert_tables,
    table,
)
from faultline.sources.logs import (
    CLOCK_TOPIC,
    MESSAGE_SCHEMA,
    PUBLISH_TOPIC,
    RELAY_TOPIC,
    read_server_lines,
    stream_messages,
)

LANDING, PROGRESS, CHECKPOINT = "landing", "progress", "_checkpoint"

@dataclass
class Progress:
    publish_max_ms: int | None = None
    relay_max_ms: int | None = None
    clock_ms: int | None = None
    closed_through: int | None = None
    verdicts_through: int | None = None
    last_stage_tick: int | None = None

    def now(self) -> int | None:
        """The time up to which both logs have been read; the clock, if there is one, goes on without them."""
        logs = [self.publish_max_ms, self.relay_max_ms]
        known = [self.clock_ms, None if None in logs else min(logs)]
        return max((ms for ms in known if ms is not None), default=None)


PROGRESS_SCHEMA = ", ".join(["batch long", *[f"{name} long" for name in asdict(Progress())]])


@dataclass
class DiagnosisStream:
    """A running diagnosis over two folders of message files and an inventory table.

    ``source``, any stream of messages of both topics such as ``kafka_messages``, takes the
    place of the folders. ``clock`` is a stream like ``clock_messages``; live jobs need one, so
    that alerts clear in an outage.

    ``out`` receives the tables ``landing``, ``detail``, ``partials``,
    ``verdicts``, ``changes`` (alerts raised and cleared), ``closings`` (when the verdicts of each tick were
    stored), ``alerts/{ip,room,cid,isp}``, ``progress`` and the stream
    checkpoint. A minute is closed ``lateness_ms`` after the newest message of both
    logs, or by the clock. Messages read later still count: their minutes are worked out again.
    ``keep_hours`` limits the stored history to that many hours, but never to less than the diagnosis looks back.
    """

    spark: SparkSession
    publish_dir: str | None
    relay_dir: str | None
    inventory_path: str
    out: str
    cfg: CascadeConfig = field(default_factory=CascadeConfig)
    lateness_ms: int = 60_000
    max_files_per_trigger: int | None = None
    show_preview: bool = False
    source: DataFrame | None = None
    clock: DataFrame | None = None
    keep_hours: int | None = None
    _kept: list = field(default_factory=list, repr=False)
    _began: datetime | None = None
    _packed_before: int | None = None

    def __post_init__(self) -> None:
        names = (DETAIL, PARTIALS, VERDICTS, CHANGES, CLOSINGS)
        self.tables: dict[str, MinuteTable] = {name: minute_table(self.spark, self.path(name), name) for name in names}

    def path(self, name: str) -> str:
        return table(self.out, name)

    # --- the streaming plan ------------------------------------------------

    def messages(self) -> DataFrame:
        """Both logs as they come, and the clock; repeated copies of a message are removed when its minute is correlated."""
        logs = self.source
        if logs is None:
            logs = stream_messages(self.spark, self.publish_dir, self.max_files_per_trigger)
            logs = logs.unionByName(stream_messages(self.spark, self.relay_dir, self.max_files_per_trigger))
        return logs if self.clock is None else logs.unionByName(self.clock)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        writer = (
            self.messages()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path(CHECKPOINT))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "60 seconds")
        return writer.start()

    def run_to_end(self) -> None:
        """Read everything available, then close the remaining ticks."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        self.flush()

    # --- state -------------------------------------------------------------

    def _progress(self, before_batch: int | None = None) -> tuple[int, Progress]:
        """The progress before a batch, by default the newest."""
        root, batch = self.path(PROGRESS), (before_batch or 0) - 1
        # Batch ids run consecutively, so the row of the batch before is found without listing all of them.
        if batch < 0 or not exists(self.spark, f"{root}/batch={batch}"):
            known = [b for b in hour_folders(self.spark, root, "batch") if before_batch is None or b < before_batch]
            if not known:
                return -1, Progress()
            batch = known[-1]
        row = self.spark.read.schema(PROGRESS_SCHEMA.split(", ", 1)[1]).parquet(f"{root}/batch={batch}").first()
        return batch, Progress(**row.asDict())

    def _save(self, batch: int, p: Progress) -> None:
        df = self.spark.createDataFrame([(batch, *asdict(p).values())], PROGRESS_SCHEMA)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path(PROGRESS))
        )

    # --- micro-batch -------------------------------------------------------

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache an intermediate reused within this micro-batch; released when the batch ends.

        Its lineage starts at stored tables, so a lost executor only recomputes it,
        and nothing piles up in the checkpoint folder over a long-running stream.
        """
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(df)
        return df

    def _release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._began = datetime.now(UTC)
        if self.source is not None:
            # Files are read again column by column, which is cheaper than to cache their text; a broker is read once.
            batch = self._keep(batch)
        try:
            _, p = self._progress(before_batch=batch_id)
            newest = batch.groupBy("topic").agg(F.max(epoch_ms(F.col("arrived_at"))).alias("ms")).collect()
            newest = {row["topic"]: row["ms"] for row in newest}
            if PUBLISH_TOPIC in newest or RELAY_TOPIC in newest:
                self._reopen(self._land(batch, batch_id), p)
            for topic, name in ((PUBLISH_TOPIC, "publish_max_ms"), (RELAY_TOPIC, "relay_max_ms"), (CLOCK_TOPIC, "clock_ms")):
                if topic in newest:
                    setattr(p, name, max(newest[topic], getattr(p, name) or newest[topic]))
            if p.now() is not None:
                self._advance(p, (p.now() - self.lateness_ms) // TICK_MS - 1)
            self._save(batch_id, p)
            self._upkeep(p)
        finally:
            self._release()

    def _land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the messages of a micro-batch by hour of arrival."""
        tick = tick_of(F.col("arrived_at"))
        landed = batch.filter(F.col("topic") != CLOCK_TOPIC).select(*MESSAGE_SCHEMA.fieldNames(), tick.alias("tick"))
        landed = landed.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "hour": F.floor(F.col("tick") / F.lit(HOUR)).cast("long")}
        )
        (
            landed.repartition("hour", "topic", "kafka_partition")
            .sortWithinPartitions("hour", "tick")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour", "batch")
            .parquet(self.path(LANDING))
        )
        return landed

    def _landed(self, first: int | None, last: int) -> DataFrame | None:
        """The messages of ticks ``first .. last``, from the folders of their hours."""
        root = self.path(LANDING)
        hours = hour_folders(self.spark, root) if first is None else range(first // HOUR, last // HOUR + 1)
        folders = [f"{root}/hour={h}" for h in hours if h <= last // HOUR]
        folders = [f for f in folders if first is None or exists(self.spark, f)]
        if not folders:
            return None
        rows = self.spark.read.schema(MESSAGE_SCHEMA).option("basePath", root).parquet(*folders)
        tick = tick_of(F.col("arrived_at"))
        rows = rows.filter(tick <= F.lit(last))
        return rows if first is None else rows.filter(tick >= F.lit(first))

    def _reopen(self, landed: DataFrame, p: Progress) -> None:
        """Work out again the closed minutes that still receive messages, as when one broker partition lags.

        Late minutes of neighbouring hours are worked out together. Verdicts from the earliest
        such minute on follow with the next ones.
        """
        if p.closed_through is None:
            return
        late = landed.filter(F.col("tick") <= F.lit(p.closed_through)).select("tick").distinct().collect()
        if not late:
            return
        ticks = sorted(int(r["tick"]) for r in late)
        first = ticks[0]
        for tick, after in zip(ticks, [*ticks[1:], None]):
            if after is None or after // HOUR > tick // HOUR + 1:
                self._close(first, tick, p)
                first = after
        if p.verdicts_through is not None:
            p.verdicts_through = min(p.verdicts_through, ticks[0] - 1)

    def flush(self) -> None:
        """End of input: close every landed tick and compute the verdicts that are still due."""
        self._began = datetime.now(UTC)
        batch, p = self._progress()
        hours = hour_folders(self.spark, self.path(LANDING))
        if not hours:
            return
        try:
            last = self._landed(hours[-1] * HOUR, hours[-1] * HOUR + HOUR - 1).agg(F.max(tick_of(F.col("arrived_at")))).first()[0]
            self._advance(p, last)
            self._save(batch, p)
        finally:
            self._release()

    def _advance(self, p: Progress, close_through: int) -> None:
        if p.closed_through is None or close_through > p.closed_through:
            start = None if p.closed_through is None else p.closed_through + 1
            self._close(start, close_through, p)
            p.closed_through = close_through
        if p.last_stage_tick is None:
            return
        due = p.last_stage_tick
        if p.clock_ms is not None:
            # From here on no row is left in any window, so there are no verdicts and the alert tables stay empty.
            due = min(p.closed_through, due + self.cfg.window + self.cfg.count_windows - 1)
        if p.verdicts_through is None or due > p.verdicts_through:
            start = None if p.verdicts_through is None else p.verdicts_through + 1
            self._diagnose(start, due)
            p.verdicts_through = due

    def _close(self, first: int | None, last: int, p: Progress) -> None:
        rows = self._landed(first, last)
        if rows is None:
            return
        if first is None:
            first = rows.agg(F.min(tick_of(F.col("arrived_at")))).first()[0]
            if first is None:
                return
        publish = rows.filter(F.col("topic") == PUBLISH_TOPIC)
        relay = rows.filter(F.col("topic") == RELAY_TOPIC)
        servers = read_server_lines(self.spark, self.inventory_path)
        joined = correlate_rows(publish, relay, servers, threshold=self.cfg.threshold)
        self.tables[DETAIL].write(joined.filter(F.col("row_key").isNotNull()), first, last)
        partials = self._keep(partials_from_detail(self.tables[DETAIL].read(first, last), self.cfg.threshold))
        self.tables[PARTIALS].write(partials, first, last)
        stage_last = partials.agg(F.max("tick")).first()[0]
        if stage_last is not None:
            p.last_stage_tick = stage_last if p.last_stage_tick is None else max(p.last_stage_tick, stage_last)

    def _diagnose(self, first: int | None, last: int) -> None:
        history = self.tables[PARTIALS].read(None if first is None else first - self.cfg.history, last)
        lo = history.agg(F.min("tick")).first()[0]
        if lo is None:
            return
        start = lo if first is None else max(lo, first - (self.cfg.count_windows - 1))
        out_first = lo if first is None else first
        verdicts = diagnose_partials(history, self.cfg, start, last, self._keep)
        verdicts = self._keep(verdicts.filter(F.col("tick") >= F.lit(out_first)))
        before = self.tables[VERDICTS].read(out_first - 1, out_first - 1)
        # The changes come first: the stored verdicts that they are compared with are about to be replaced.
        self.tables[CHANGES].write(transitions(before.unionByName(verdicts), out_first, last), out_first, last)
        self.tables[VERDICTS].write(verdicts, out_first, last)
        replace_alert_tables(verdicts, last, self.path(ALERTS))
        self._record(verdicts, out_first, last)
        if self.show_preview:
            preview(verdicts).orderBy("tick", "kind", "member").show(40, truncate=False)

    def _record(self, verdicts: DataFrame, first: int, last: int) -> None:
        """Note for each tick when its verdicts were stored, and how long after the micro-batch began."""
        now = datetime.now(UTC)
        work = (now - self._began).total_seconds() * 1000
        counts = verdicts.groupBy("tick").agg(F.count("*").alias("n_verdicts"))
        ticks = self.spark.range(first, last + 1).withColumnRenamed("id", "tick").join(counts, "tick", "left")
        ticks = ticks.fillna(0, ["n_verdicts"]).withColumns({"written_at": F.lit(now), "work_ms": F.lit(int(work)).cast("long")})
        self.tables[CLOSINGS].write(ticks, first, last)

    def _upkeep(self, p: Progress) -> None:
        """Once an hour, pack the hours that are over and drop those past their retention."""
        if p.verdicts_through is None:
            return
        hour = p.verdicts_through // HOUR
        if self._packed_before == hour:
            return
        for stored in self.tables.values():
            stored.pack(hour * HOUR)
            if self.keep_hours is not None:
                stored.expire(min((hour - self.keep_hours) * HOUR, p.verdicts_through - self.cfg.history))
        self._packed_before = hour

    # --- results -----------------------------------------------------------

    def verdicts(self) -> DataFrame:
        return self.tables[VERDICTS].read()
