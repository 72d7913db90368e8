"""Structured Streaming jobs over the ad topics.

Each job is one streaming query whose result is sent to every sink from a
single ``foreachBatch`` (Kafka or a file topic, and optionally the console),
so the topic is read once per analysis rather than once per sink. Offsets
and state live in the checkpoint folder, kept apart from output data; a
restarted job resumes after its last committed trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorlens.operators import comparisons, feeds, live
from motorlens.sources.files import write_table
from motorlens.sources.messages import ENVELOPE, ConsoleSink


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def fan_out(result: DataFrame, sinks: Sequence, mode: str, checkpoint: str, trigger: dict | None = None,
            name: str | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start one query that writes each trigger's rows to every sink.

    The trigger's rows are persisted once and released after the last sink,
    so they are computed a single time. ``finish`` turns them into what is
    written, with operations that a stream itself doesn't allow.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = finish(batch) if finish else batch
            for sink in sinks:
                sink.write(rows, batch_id)
        finally:
            batch.unpersist()

    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


#: Results that grow with the feed: they have a row for every message or every silence.
GROWING = {"vin_check", "ad_price_check", "feed_gaps"}


def console(name: str) -> ConsoleSink:
    """The console for a result: tables of totals are printed whole, of a result that grows with the feed the first 20 rows."""
    return ConsoleSink(20 if name in GROWING else None)


def write_messages(result: DataFrame, sink, mode: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send a streaming result to one topic sink as keyless JSON messages."""
    return fan_out(result, [sink], mode, checkpoint, trigger)


def write_console(result: DataFrame, mode: str, truncate: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Print every trigger's rows (no checkpoint: a console view is not resumed)."""
    writer = result.writeStream.outputMode(mode).format("console").option("truncate", str(truncate).lower())
    return _trigger(writer, trigger).start()


def write_snapshots(result: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Replace ``folder`` with the full result as headed CSV on every trigger.

    For complete-mode results; a replayed trigger rewrites the same snapshot.
    A ``window`` struct column is flattened to ``window_start`` and
    ``window_end``. Keep ``checkpoint`` outside ``folder``.
    """
    def snapshot(batch: DataFrame, batch_id: int) -> None:
        flat = batch
        if "window" in batch.columns:
            rest = [c for c in batch.columns if c != "window"]
            flat = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest)
        write_table(flat, folder, "csv")

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot)
    return _trigger(writer, trigger).start()


def vin_check_result(messages: DataFrame) -> DataFrame:
    """One verdict per message: the decoded ``VIN`` and ``is_vin_valid``."""
    return feeds.validate_vins(feeds.decode_us_ads(messages, columns=["vin"])).select(F.col("vin").alias("VIN"), "is_vin_valid")


def avg_mileage_result(messages: DataFrame) -> DataFrame:
    """Running mean odometer per model-year text, under the published names."""
    ads = feeds.decode_us_ads(messages, columns=["year", "odometer"])
    return live.running_mileage_by_year(ads).withColumnRenamed("avg_mileage", "AvgMileage")


def excellent_condition_result(messages: DataFrame, condition: str = "excellent") -> DataFrame:
    """Running count of ads in ``condition`` per maker, under the published names."""
    ads = feeds.decode_us_ads(messages, columns=["manufacturer", "condition"])
    return live.condition_leaderboard(ads, condition).withColumnRenamed("cars", "NumOfCars")


def ads_per_state_result(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (window, state) pairs so far, under the published names."""
    ads = feeds.decode_us_ads(messages, columns=["timestamp", "state"])
    return live.busiest_state_windows(ads, k=k).withColumnRenamed("ads", "NumOfAds")


def combined_mileage_result(us_messages: DataFrame, eu_messages: DataFrame, eu_odometer_factor: float = 1.0) -> DataFrame:
    """Running mean odometer per integer year over both feeds."""
    us_ads = feeds.decode_us_ads(us_messages, columns=feeds.MERGED_US_COLUMNS)
    merged = feeds.merge_feeds(us_ads, feeds.decode_eu_ads(eu_messages), eu_odometer_factor)
    return live.combined_mileage_by_year(merged).withColumnRenamed("avg_mileage", "AvgMileage")


def start_vin_check(messages: DataFrame, sinks: Sequence, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one verdict message per record (topic ``vin_check``)."""
    return fan_out(vin_check_result(messages), sinks, "append", checkpoint, trigger, "vin_check")


def start_avg_mileage(messages: DataFrame, sinks: Sequence, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Republish the full running-mileage table each trigger (topic ``avg_mileage``)."""
    return fan_out(avg_mileage_result(messages), sinks, "complete", checkpoint, trigger, "avg_mileage")


def start_excellent_condition(messages: DataFrame, sinks: Sequence, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Republish the full condition leaderboard each trigger (topic ``exc_condition``)."""
    return fan_out(excellent_condition_result(messages), sinks, "complete", checkpoint, trigger, "exc_condition")


def start_ads_per_state(messages: DataFrame, sinks: Sequence, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Republish the busiest state windows each trigger (topic ``ads_per_state``)."""
    return fan_out(ads_per_state_result(messages), sinks, "complete", checkpoint, trigger, "ads_per_state")


def start_combined_mileage(us_messages: DataFrame, eu_messages: DataFrame, sinks: Sequence, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Republish the combined running-mileage table each trigger."""
    return fan_out(combined_mileage_result(us_messages, eu_messages), sinks, "complete", checkpoint, trigger,
                   "combined_mileage")


def start_price_check(messages: DataFrame, prices: DataFrame, sinks: Sequence, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each message's price against what dealers ask for the same car (topic ``ad_price_check``).

    ``prices`` is a stored ``comparisons.dealer_prices`` table; every trigger reads it.
    """
    ads = feeds.decode_us_ads(messages, columns=["id", "price", "year", "manufacturer", "model"], keep=("partition", "offset"))
    return fan_out(comparisons.check_prices(ads, prices), sinks, "append", checkpoint, trigger, "ad_price_check")


def start_feed_gaps(messages: DataFrame, sinks: Sequence, checkpoint: str, max_silence: int = live.MAX_SILENCE,
                    trigger: dict | None = None) -> StreamingQuery:
    """Republish each trigger when ads from a state stopped arriving and when they resumed (topic ``feed_gaps``).

    The state kept is one row per stretch of messages without a silence, not
    the messages. It is kept for good, so a late message still mends a gap.
    """
    ads = feeds.decode_us_ads(messages, columns=["timestamp", "state"])
    return fan_out(live.busy_stretches(ads, max_silence), sinks, "complete", checkpoint, trigger, "feed_gaps",
                   lambda stretches: live.feed_gaps(stretches, max_silence))


def start_ad_cube(messages: DataFrame, sinks: Sequence, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each trigger's messages by hour, state, manufacturer and condition, with all subtotals.

    No state is kept: counts of different triggers add up (``live.ad_cube_totals``), so
    a message may come as late as it likes and a trigger costs only its own messages.
    """
    ads = feeds.decode_us_ads(messages, columns=["timestamp", *live.CUBE_FIELDS, "price"])
    return fan_out(ads, sinks, "append", checkpoint, trigger, "ad_cube", live.ad_cube)


#: The live results kept from the US ad topic, by the topic that each is published to.
LIVE_RESULTS = {"vin_check": start_vin_check, "avg_mileage": start_avg_mileage, "exc_condition": start_excellent_condition,
                "ads_per_state": start_ads_per_state}


def run_live_results(read: Callable[[], DataFrame], sinks: Callable[[str], Sequence], checkpoints: str, trigger: dict | None = None) -> None:
    """Keep all live results from one topic until the trigger has no more data or one of them fails.

    ``read`` subscribes to the topic and ``sinks`` gives each result its
    sinks. Every result has its own checkpoint below ``checkpoints``, so after
    a stop each goes on where it was, whichever had got further. If one
    fails, the others are stopped too and the error is raised, so that a
    restart finds none of them still running.
    """
    running = []
    try:
        for name, start in LIVE_RESULTS.items():
            running.append(start(read(), sinks(name), f"{checkpoints.rstrip('/')}/{name}", trigger))
        waiting = list(running)
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def start_ads_per_state_snapshots(messages: DataFrame, folder: str, checkpoint: str,
                                  trigger: dict | None = None, k: int = 10) -> StreamingQuery:
    """Replace ``folder`` with the current busiest-window table as headed CSV on
    every trigger. A replayed trigger rewrites the same snapshot."""
    ads = feeds.decode_us_ads(messages, columns=["timestamp", "state"])
    return write_snapshots(live.busiest_state_windows(ads, k=k), folder, checkpoint, trigger)


def start_closed_windows(messages: DataFrame, out: str, checkpoint: str, delay: str = "35 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each closed (window, state) count once to Parquet files under ``out``.

    State is dropped as the watermark passes; records later than the
    watermark are dropped too. Rank the closed windows with
    ``live.rank_closed_windows``.
    """
    closed = live.closed_state_windows(feeds.decode_us_ads(messages, columns=["timestamp", "state"]), delay)
    writer = closed.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(out)


def start_feed_quality(messages: DataFrame, out: str, checkpoint: str, delay: str = "35 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each closed hour's feed-quality counts once to Parquet files under ``out``."""
    quality = live.feed_quality_by_hour(messages, delay)
    writer = quality.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(out)


def start_feed_copy(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every message once, envelope unchanged, to Parquet files under ``out``.

    The file sink commits each trigger's files in its own log, so a replayed
    trigger is not delivered twice.
    """
    writer = messages.select(*ENVELOPE).writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(out)


def start_dedupe(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Track the first copy of each re-sent message, exactly, on a stream.

    Copies are grouped by SHA-256 digests of key and value, and the state of
    a message is only the position of its best copy so far (timestamp,
    partition, offset, topic), not its payload. Update mode writes the
    positions a trigger improved to ``out/batch_id=<n>`` (replaced on replay).
    ``read_deduped`` joins the best positions with the stored feed copy (see
    ``start_feed_copy``), which gives the answer over the whole stream
    however late a copy arrives.
    """
    keyed = messages.select(
        F.coalesce(F.sha2("key", 256), F.lit("-")).alias("key_digest"),
        F.coalesce(F.sha2("value", 256), F.lit("-")).alias("value_digest"),
        F.struct("timestamp", "partition", "offset", "topic").alias("position"),
    )
    best = keyed.groupBy("key_digest", "value_digest").agg(F.min("position").alias("first"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.select("key_digest", "value_digest", "first.*").write.mode("overwrite").parquet(
            f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, trigger).start()


def read_deduped(spark, positions: str, feed: DataFrame) -> DataFrame:
    """The de-duplicated ads after ``start_dedupe``: decoded, with partition and offset.

    ``feed`` holds every message once (the stored copy of the topic); the
    best position of each message is the minimum over all emitted updates.
    """
    updates = spark.read.parquet(positions)
    best = (
        updates.groupBy("key_digest", "value_digest")
        .agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"))
        .select("first.*")
    )
    kept = feed.join(best, ["topic", "partition", "offset", "timestamp"], "left_semi")
    return feeds.decode_us_ads(kept, keep=("partition", "offset"))


def start_quarantine(messages: DataFrame, good_sinks: Sequence, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Set aside unparseable messages and keep processing the good ones.

    Bad messages go to ``quarantine/batch_id=<n>``; the decoded good ads go
    to every sink in ``good_sinks``. Each payload is parsed once; what is
    held for the trigger is the decoded ads and the bad payloads.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        judged = feeds.judge_messages(batch).persist()
        try:
            feeds.bad_messages(judged).write.mode("overwrite").parquet(
                f"{quarantine.rstrip('/')}/batch_id={batch_id}")
            good = judged.filter("not bad").select(*feeds.US_AD_COLUMNS)
            for sink in good_sinks:
                sink.write(good, batch_id)
        finally:
            judged.unpersist()

    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(split)
    return _trigger(writer, trigger).start()
