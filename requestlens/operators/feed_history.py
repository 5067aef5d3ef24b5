"""What the status feed told over time: monthly states, moves between statuses, and where it and the export disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import DATE_FORMATS
from requestlens.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, civil_date, epoch_seconds
from requestlens.operators.versions import latest_request_versions, newest_values, winning_messages
from requestlens.session import ensure_checkpoint_dir


def _status(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def status_at_month_end(raw: DataFrame, updates: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Runs of months over which the feed had told the same status of a request, without hindsight.

    A request's months go from its earliest creation to the feed's last month;
    requests without a readable creation date are left out. What was known at a
    month's end comes from messages received by then: the latest action decides,
    then the larger message id. Before any message the status is null.
    Messages are first reduced to one per request and month.
    """
    received = F.trunc(F.col("received_at").cast("date"), "month")
    last = F.lit(updates.agg(F.max(received)).first()[0]).cast("date")
    created = F.trunc(civil_date(F.min(epoch_seconds("created_date", formats))), "month")
    requests = raw.groupBy("unique_key").agg(created.alias("month")).where(F.col("month") <= last)
    message = F.struct(epoch_seconds("resolution_action_updated_date", formats).alias("event"), "update_id", _status("status").alias("status"))
    told = updates.where("status is not null").groupBy("unique_key", received.alias("received")).agg(F.max(message).alias("message"))
    told = told.join(requests, "unique_key").select("unique_key", F.greatest("received", "month").alias("month"), "message")
    begun = requests.select("*", F.lit(None).cast(told.schema["message"].dataType).alias("message"))
    months = begun.unionByName(told).groupBy("unique_key", "month").agg(F.max("message").alias("message"))

    in_order = Window.partitionBy("unique_key").orderBy("month")
    known = months.select("unique_key", "month", F.max("message").over(in_order)["status"].alias("known_status"))
    previous = F.lag(F.struct("known_status")).over(in_order)  # null only at the first month
    runs = known.withColumn("starts", previous.isNull() | ~F.col("known_status").eqNullSafe(previous["known_status"])).where("starts")
    until = F.add_months(F.lead("month").over(in_order), -1)
    return runs.select("unique_key", F.col("month").alias("first_month"), F.coalesce(until, last).alias("last_month"), "known_status")


def _with_previous(rows: DataFrame, key: str, time: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of ``values`` of the row before, within each key (null at its first row).

    Rows are put in order per key and day; the last row of each day then serves
    the next one. So a key with a large share of all rows is spread over its days.
    """
    day = F.floor(F.col(time) / SECONDS_PER_DAY)
    rows = rows.withColumn("__day", day)
    value, place = F.struct(*values), F.struct(*order)
    ends = rows.groupBy(key, "__day").agg(F.max_by(value, place).alias("__end"))
    before = ends.select(key, "__day", F.lag("__end").over(Window.partitionBy(key).orderBy("__day")).alias("__before"))
    inner = F.lag(value).over(Window.partitionBy(key, "__day").orderBy(*order))
    return rows.withColumn("__inner", inner).join(before, [key, "__day"]).withColumn("previous", F.coalesce("__inner", "__before")).drop(
        "__day", "__inner", "__before"
    )


def status_transitions(raw: DataFrame, updates: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Per agency, how often requests move from one status to another, and their mean stay in hours before it.

    Repeated deliveries count once; messages without a status or a readable
    action date are left out. Messages that repeat a status don't start a new
    stay. ``agency`` is null for requests that the export lacks.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    times = updates.select("unique_key", "update_id", epoch_seconds("resolution_action_updated_date", formats).alias("time"), _status("status").alias("status"))
    messages = times.where("time is not null and status is not null").distinct()
    order = ["time", "update_id"]
    told = _with_previous(messages, "unique_key", "time", order, ["status"])
    changes = told.where("previous is null or status <> previous.status").drop("previous").checkpoint()
    moves = _with_previous(changes, "unique_key", "time", order, ["status", "time"]).where("previous is not null")
    stays = moves.groupBy("unique_key", F.col("previous.status").alias("status"), F.col("status").alias("next_status")).agg(
        F.count(F.lit(1)).alias("moves"), F.sum(F.col("time") - F.col("previous.time")).alias("seconds")
    )
    counted = stays.join(newest_values(raw, ["agency"], formats), "unique_key", "left").groupBy("agency", "status", "next_status")
    return counted.agg(
        F.sum("moves").alias("transitions"), (F.sum("seconds") / F.sum("moves") / F.lit(float(SECONDS_PER_HOUR))).alias("mean_hours")
    )


def reconcile_feed(raw: DataFrame, updates: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Requests of the feed whose closing the export tells differently, or that it lacks.

    Both sides are compared by their latest word on a request. Closing times
    are compared only where both call the request closed.
    """
    def view(rows, status, side):
        return rows.select("unique_key", F.col(status).alias(f"{side}_status"), epoch_seconds(status.replace("status", "closed_date"), formats).alias(f"{side}_closing_timestamp"))

    feed = view(winning_messages(updates, formats), "msg_status", "feed")
    export = view(latest_request_versions(raw, formats), "status", "export").withColumn("listed", F.lit(True))
    both = feed.join(export, "unique_key", "left")

    def closed(side):
        return F.coalesce(_status(f"{side}_status") == "closed", F.lit(False))

    same_time = F.col("feed_closing_timestamp").eqNullSafe(F.col("export_closing_timestamp"))
    issue = (
        F.when(F.col("listed").isNull(), "unknown_request")
        .when(closed("feed") & ~closed("export"), "closed_in_feed_only")
        .when(closed("export") & ~closed("feed"), "closed_in_export_only")
        .when(closed("feed") & closed("export") & ~same_time, "closing_differs")
    )
    return both.withColumn("issue", issue).where("issue is not null").select(
        "unique_key", "issue", "export_status", "feed_status", "export_closing_timestamp", "feed_closing_timestamp"
    )
