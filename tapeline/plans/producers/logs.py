"""Parse the producers' JSON log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.columns import evaluate_once
from tapeline.functions.strict_json import (
    member,
    variant_as_double,
    variant_as_type,
    with_parsed_json,
)
from tapeline.functions.times import HOUR, period_start

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?Z\z"


def parse_log_events(
    logs: DataFrame,
    events: Sequence[str],
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Parse log lines matching ``events`` into ``event``, ``logged_at`` and the requested fields.

    Lines are deduplicated, and only strict JSON objects with a valid UTC timestamp are kept.
    ``texts`` names string fields and ``numbers`` numeric fields; values of other types become null.
    """
    # Prefilter before parsing: a match must contain either the event name or an escape sequence.
    candidates = logs.filter(F.col("line").rlike("|".join([*events, r"\\"])))
    string_fields = ["event", "timestamp", *texts]
    entry = F.struct(
        *(
            variant_as_type(member("document", key), "string").alias(key)
            for key in string_fields
        ),
        *(variant_as_double(member("document", key)).alias(key) for key in numbers),
    )
    raw_ts = F.col("timestamp")
    return (
        with_parsed_json(candidates, "line", "document")
        .withColumn("entry", evaluate_once(entry))
        .select("line_id", "process_id", "config_id", "entry.*")
        .withColumn(
            "logged_at",
            F.when(raw_ts.rlike(_TIMESTAMP_PATTERN), raw_ts.try_cast("timestamp")),
        )
        .filter(F.col("event").isin(*events) & F.isnotnull("logged_at"))
        .drop("timestamp")
        .distinct()
    )


def build_delivery_report(logs: DataFrame) -> DataFrame:
    """Count delivered, failed and dropped messages per config and hour, with the top error."""
    outcome_events = {
        "delivered": "delivered",
        "failed": "delivery_failed",
        "dropped": "message_processing_failed",
    }
    hour_start = period_start("logged_at", HOUR).alias("hour_start")
    error = F.when(F.col("event") != outcome_events["delivered"], F.col("error")).alias(
        "error"
    )
    counts_by_error = (
        parse_log_events(logs, list(outcome_events.values()), texts=["error"])
        .groupBy("config_id", hour_start, error)
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(name)
                for name, event in outcome_events.items()
            )
        )
    )
    error_sort_key = F.when(
        F.isnotnull("error"), F.struct(-(F.col("failed") + F.col("dropped")), "error")
    )
    return counts_by_error.groupBy("config_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in outcome_events),
        F.try_divide(F.sum("failed"), F.sum("delivered") + F.sum("failed")).alias(
            "failure_rate"
        ),
        F.min(error_sort_key)["error"].alias("top_error"),
    )
