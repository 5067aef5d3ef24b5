"""Request versions: the latest snapshot per key, and merging the status feed.

Both pick one row per key with ``max`` over a struct whose leading fields
are the ordering rule. That is an aggregation, not a window sort: partial
aggregation keeps one candidate per key per task before the shuffle, so a
key with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.session import ensure_checkpoint_dir
from requestlens.config import DATE_FORMATS
from requestlens.functions.dates import epoch_seconds

VERSION_COLUMNS = ("unique_key", "created_date", "closed_date", "status", "resolution_action_updated_date", "complaint_type")


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def latest_request_versions(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """One row per unique_key: its most recent snapshot, and how many raw rows it had.

    Latest action date first (null or unparseable is earliest), then a
    non-empty closed_date over a missing one, then the greatest (status,
    closed_date, created_date) as text with nulls lowest.
    """
    ranked = F.struct(
        epoch_seconds("resolution_action_updated_date", formats).alias("event"),
        _non_empty("closed_date").alias("has_closed"),
        F.col("status"), F.col("closed_date"), F.col("created_date"),
        F.col("complaint_type"), F.col("resolution_action_updated_date"),
    )
    best = raw.groupBy("unique_key").agg(F.max(ranked).alias("__v"), F.count(F.lit(1)).cast("bigint").alias("versions"))
    return best.select(*["unique_key"] + [F.col("__v")[c].alias(c) for c in VERSION_COLUMNS[1:]], "versions")


def comparable_snapshots(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """``unique_key`` and the row as ``snapshot``, a struct that compares by age.

    The order is that of latest_request_versions; the remaining columns, in
    table order, decide between rows that it leaves equal.
    """
    first = ("status", "closed_date", "created_date")
    snapshot = F.struct(
        epoch_seconds("resolution_action_updated_date", formats).alias("__event"),
        _non_empty("closed_date").alias("__has_closed"),
        *first, *[c for c in raw.columns if c not in (*first, "unique_key")],
    )
    return raw.select("unique_key", snapshot.alias("snapshot"))


def newest_snapshots(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """``unique_key`` and its newest row as ``snapshot``, by the order of comparable_snapshots."""
    return comparable_snapshots(raw, formats).groupBy("unique_key").agg(F.max("snapshot").alias("snapshot"))


def newest_values(raw: DataFrame, columns: Sequence[str], formats=DATE_FORMATS) -> DataFrame:
    """``unique_key`` and the given columns of each request's newest snapshot, as newest_snapshots picks it.

    Columns after the last one asked for, such as long descriptions, cannot
    change these values and are not read.
    """
    order = raw.columns
    until = max(order.index(c) for c in columns)
    first = ("unique_key", "created_date", "closed_date", "status", "resolution_action_updated_date")
    needed = raw.select(*[c for i, c in enumerate(order) if i <= until or c in first])
    return newest_snapshots(needed, formats).select("unique_key", *[F.col("snapshot")[c].alias(c) for c in columns])


def winning_messages(updates: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Per key, the feed message with the latest event time, ties to the larger update_id.

    Repeated deliveries are identical rows, so taking a maximum needs no
    de-duplication first.
    """
    ranked = F.struct(
        epoch_seconds("resolution_action_updated_date", formats).alias("event"),
        F.col("update_id"), F.col("status"), F.col("closed_date"), F.col("resolution_action_updated_date"),
    )
    best = updates.groupBy("unique_key").agg(F.max(ranked).alias("__m"))
    return best.select("unique_key", *[F.col("__m")[c].alias(f"msg_{c}") for c in
                                       ("event", "update_id", "status", "closed_date", "resolution_action_updated_date")])


def merge_status_updates(requests: DataFrame, updates: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Apply each request's winning feed message when it is newer than the request.

    A newer message sets status, closed_date and the action date to its
    non-null values and records its update_id; otherwise the request keeps
    its row (and any earlier last_update_id). Unknown keys change nothing.
    Merging the same feed twice gives the same table.
    """
    if "last_update_id" not in requests.columns:
        requests = requests.withColumn("last_update_id", F.lit(None).cast("bigint"))
    merged = requests.join(winning_messages(updates, formats), "unique_key", "left")
    own = epoch_seconds("resolution_action_updated_date", formats)
    newer = F.coalesce(F.col("msg_event") > F.coalesce(own, F.lit(-(2**62))), F.lit(False))
    out = merged.withColumns({
        "status": F.when(newer, F.coalesce("msg_status", "status")).otherwise(F.col("status")),
        "closed_date": F.when(newer, F.coalesce("msg_closed_date", "closed_date")).otherwise(F.col("closed_date")),
        "resolution_action_updated_date": F.when(
            newer, F.coalesce("msg_resolution_action_updated_date", "resolution_action_updated_date")
        ).otherwise(F.col("resolution_action_updated_date")),
        "last_update_id": F.when(newer, F.col("msg_update_id")).otherwise(F.col("last_update_id")),
    })
    return out.drop(*[c for c in out.columns if c.startswith("msg_")])


def unknown_key_messages(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed messages naming keys the request table does not have, each once."""
    return updates.dropDuplicates(["update_id"]).join(requests.select("unique_key"), "unique_key", "left_anti")


def open_request_backlog(raw: DataFrame, taxonomy, ranges, formats=DATE_FORMATS) -> DataFrame:
    """Requests of listed types still open at the end of each month, per borough and type.

    Each request counts once, in its latest snapshot (as latest_request_versions
    picks it), with borough upper-cased and filled from its ZIP as cleaning
    does. It is open at the end of a month when it was created before the
    month ended and was not closed by then; a request without a closing date
    stays open through the month of the export's latest creation, the last one
    reported, and one
    whose creation or closing date is present but unreadable is left out.
    Each request is expanded over the months it stays open, a
    number bounded by the export's month span, and counted in one aggregation.
    """
    from requestlens.functions import dates
    from requestlens.operators import cleaning

    ranked = F.struct(
        epoch_seconds("resolution_action_updated_date", formats).alias("event"),
        _non_empty("closed_date").alias("has_closed"),
        F.col("status"), F.col("closed_date"), F.col("created_date"),
        F.col("complaint_type"), F.col("resolution_action_updated_date"),
        F.col("borough"), F.col("incident_zip"),
    )
    latest = raw.groupBy("unique_key").agg(F.max(ranked).alias("__v")).select("unique_key", "__v.*")
    latest = latest.where(taxonomy.is_listed(F.col("complaint_type")))
    latest = cleaning.uppercase_columns(latest, ("borough",))
    latest = cleaning.impute_area_from_zip(cleaning.normalize_zip_column(latest), ranges, ("borough",))
    created = epoch_seconds("created_date", formats)
    closed = epoch_seconds("closed_date", formats)

    def month_index(secs):
        return dates.year_of(secs) * 12 + dates.month_of(secs) - 1

    timed = latest.select(
        "borough", "complaint_type",
        month_index(created).alias("__from"),
        (month_index(closed) - 1).alias("__closed_before"),
        _non_empty("closed_date").alias("__has_closing"),
    ).where(F.col("__from").isNotNull() & (~F.col("__has_closing") | F.col("__closed_before").isNotNull()))
    ensure_checkpoint_dir(timed.sparkSession)
    timed = timed.checkpoint()  # read twice: for the last month, and to count
    last = timed.agg(F.max("__from")).first()[0]
    if last is None:
        return timed.sparkSession.createDataFrame(
            [], "month_end date, borough string, complaint_type string, open_requests bigint"
        )
    until = F.least(F.col("__closed_before"), F.lit(last))  # the last month where there is no closing
    months = timed.where(until >= F.col("__from")).select(
        "borough", "complaint_type", F.explode(F.sequence(F.col("__from"), until)).alias("__m")
    )
    counts = months.groupBy("__m", "borough", "complaint_type").agg(F.count(F.lit(1)).cast("bigint").alias("open_requests"))
    month_end = F.last_day(F.make_date((F.col("__m") / 12).cast("int"), (F.col("__m") % 12 + 1).cast("int"), F.lit(1)))
    return counts.select(month_end.alias("month_end"), "borough", "complaint_type", "open_requests")


def feed_latency_report(updates: DataFrame, formats=DATE_FORMATS, accuracy: int = 10_000) -> DataFrame:
    """How late each sending system delivers status messages.

    Per source (null is its own group), over messages de-duplicated by
    update_id: the count, and the mean, approximate median and 90th
    percentile and maximum of the hours between the action's event time and
    the message's arrival, plus the share arriving more than a day late.
    Messages whose action date cannot be read are left out. The delay
    spread is what a streaming job's watermark has to cover.
    """
    arrival = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    event = epoch_seconds("resolution_action_updated_date", formats)
    messages = updates.dropDuplicates(["update_id"]).select(
        "source", ((arrival - event) / F.lit(3600.0)).alias("delay_hours")
    ).where(F.col("delay_hours").isNotNull())
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    agg = messages.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        q.alias("__q"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.avg((F.col("delay_hours") > 24).cast("double")).alias("late_share"),
    )
    return agg.select(
        "source", "messages", "mean_delay_hours",
        F.col("__q")[0].alias("p50_delay_hours"), F.col("__q")[1].alias("p90_delay_hours"),
        "max_delay_hours", "late_share",
    )


def agency_closure_rate(raw: DataFrame, formats=DATE_FORMATS, within_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Per agency and month of creation, the share of requests closed within a week.

    Snapshots of a request are first folded into one row per agency, month and
    key, which counts as closed in time if any of them is. Open requests count
    in the total; rows whose creation date cannot be read are left out.
    """
    from requestlens.functions import dates

    created, closed = epoch_seconds("created_date", formats), epoch_seconds("closed_date", formats)
    month = F.make_date(dates.year_of("__created"), dates.month_of("__created"), F.lit(1))
    timed = raw.select("agency", "unique_key", created.alias("__created"), (closed - created).alias("__took"))
    in_time = F.coalesce((F.col("__took") > 0) & (F.col("__took") <= within_seconds), F.lit(False))
    requests = timed.where(F.col("__created").isNotNull()).groupBy("agency", month.alias("month"), "unique_key").agg(
        F.max(in_time.cast("int")).alias("in_time")
    )
    counts = requests.groupBy("agency", "month").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("in_time").alias("closed_within_week")
    )
    return counts.withColumn("closure_rate", F.col("closed_within_week") / F.col("requests"))
