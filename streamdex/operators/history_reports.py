"""Reports over the versions that documents went through (see ``document_versions``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamdex.operators.documents import DEFAULT_ORDER, DOC_KEY
from streamdex.operators.monitoring import utc_day
from streamdex.operators.sequence import running_count

COMPARED = ("cusip", "isin", "value", "currency")


def daily_totals(versions: DataFrame) -> DataFrame:
    """Documents and their summed value per day, index and currency, as they stood at the end of each day.

    A document counts as one from the day its currency is first the day's last,
    and as minus one from the day another follows; the sums of these changes over
    the days are the totals, so a document costs a row per day it was written, not
    per day it exists.
    """
    by_day = versions.groupBy(*DOC_KEY, utc_day(F.col("timestamp")).alias("day")).agg(F.max_by(F.struct("currency", "value"), "version").alias("now"))
    before = F.lag("now").over(Window.partitionBy(*DOC_KEY).orderBy("day"))
    steps = by_day.withColumn("before", before)
    change = lambda side, sign: steps.where(F.col(side).isNotNull()).select(
        "day", "index_name", f"{side}.currency", F.lit(sign).alias("documents"), (F.col(f"{side}.value").cast("long") * sign).alias("value"),
        F.when(F.col(f"{side}.value").isNotNull(), sign).otherwise(0).alias("valued"))
    changes = change("now", 1).unionByName(change("before", -1))
    group = ["index_name", "currency"]
    daily = changes.groupBy("day", *group).agg(*(F.sum(c).alias(c) for c in ("documents", "value", "valued")))
    last = versions.agg(F.max(utc_day(F.col("timestamp")))).first()[0]
    # Each row holds until the day before the group's next one.
    so_far = Window.partitionBy(*group).orderBy("day")
    totals = daily.select("day", *group, *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("documents", "value", "valued")),
                          F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(last).cast("date")).alias("until"))
    return totals.where("documents > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), *group, "documents", F.when(F.col("valued") > 0, F.col("value")).alias("total_value"))


def reconcile_records(records: DataFrame, accepted: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each file record beside the version its document had at the file's time, with the fields that differ.

    ``records`` has file_name, line_number, modified_at, the document key and the
    record fields; ``accepted`` has one row per routed message. A document's version
    is the number of its messages so far. They are counted over messages and records
    in one order of time, so a document with very many of both is spread over tasks.
    """
    place, (time, *position) = ["file_name", "line_number"], order
    written = accepted.select(*DOC_KEY, F.col(time).alias("at"), *position, *COMPARED)
    landed = records.dropna(subset=place).select(*DOC_KEY, F.col("modified_at").alias("at"), *place, *COMPARED)
    # Messages have no file name, so they come before the records of the same time.
    events = landed.unionByName(written, allowMissingColumns=True)
    is_message = F.col("file_name").isNull()
    counted = running_count(events, DOC_KEY, ["at", F.col("file_name").asc_nulls_first(), "line_number", *position], is_message, out="version")
    held = counted.where(is_message).select(*DOC_KEY, "version", F.struct(*COMPARED).alias("held"))
    found = counted.where(~is_message).join(held, [*DOC_KEY, "version"], "left")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in COMPARED)))
    known = F.col("version") > 0
    return found.select(*place, *DOC_KEY, F.when(known, F.col("version")).alias("version"), F.when(known, differing).alias("differing_fields"))
