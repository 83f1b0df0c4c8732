"""Windows services captured per machine: the database product's services and their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import capture_key

SERVICE_CAPTURE_GRAIN = "day"


def service_inventory(services: DataFrame) -> DataFrame:
    """Services whose display name contains ``SQL`` in any case; every capture and repeat kept."""
    return services.filter(F.lower("display_name").contains("sql")).select(
        "machine_name", "service_name", "display_name", "state", "start_mode", "start_name", "captured_at"
    )


def service_state_changes(services: DataFrame, grain: str = SERVICE_CAPTURE_GRAIN) -> DataFrame:
    """SQL services whose state differs between consecutive captures of their machine.

    A capture is one capture day of the machine.  A service listed twice in one capture
    uses its greatest state; null is a state of its own.
    """
    tagged = services.withColumn("machine", fold_name("machine_name")).withColumn("capture", capture_key("captured_at", grain))
    captures = tagged.select("machine", "capture").distinct()
    w = Window.partitionBy("machine").orderBy("capture")
    pairs = captures.withColumn("next_capture", F.lead("capture").over(w)).filter(F.col("next_capture").isNotNull())
    sql = tagged.filter(F.lower("display_name").contains("sql")).groupBy(
        "machine", fold_name("service_name").alias("service"), "capture"
    ).agg(F.max("state").alias("state"))
    earlier = sql.select("machine", "service", "capture", F.col("state").alias("from_state"))
    later = sql.select(
        "machine", "service", F.col("capture").alias("next_capture"), F.col("state").alias("to_state")
    )
    joined = pairs.join(earlier, ["machine", "capture"]).join(later, ["machine", "service", "next_capture"])
    return joined.filter(~F.col("from_state").eqNullSafe(F.col("to_state"))).select(
        F.col("machine").alias("machine_name"),
        F.col("service").alias("service_name"),
        F.col("capture").alias("from_capture"),
        F.col("next_capture").alias("to_capture"),
        "from_state",
        "to_state",
    )


def service_state_pivot(
    services: DataFrame,
    date_from: str | None = None,
    grain: str = SERVICE_CAPTURE_GRAIN,
) -> DataFrame:
    """One row per machine and SQL service, one column per capture (ascending), each the
    greatest state in that capture or ``'0'`` when the service was not listed.

    ``date_from`` (inclusive) bounds the captures and so the width of the result.
    """
    sql = (
        services.filter(F.lower("display_name").contains("sql"))
        .withColumn("machine", fold_name("machine_name"))
        .withColumn("capture", F.date_format(capture_key("captured_at", grain).cast("timestamp"), "yyyy-MM-dd"))
    )
    if date_from is not None:
        sql = sql.filter(F.col("captured_at") >= F.lit(date_from).cast("timestamp_ntz"))
    # The names of the result's columns, one for each capture day.
    names = [r.capture for r in sql.select("capture").distinct().orderBy("capture").collect()]
    wide = (
        sql.groupBy(F.col("machine").alias("machine_name"), fold_name("service_name").alias("service_name"))
        .pivot("capture", names)
        .agg(F.max(F.coalesce("state", F.lit("0"))))
    )
    return wide.fillna("0", subset=names) if names else wide
