"""Audit producer reconnect backoff, since exchanges ban clients that reconnect too often."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MICROS_PER_SECOND
from tapeline.operators.slices import Slices, previous
from tapeline.plans.producers.logs import parse_log_events
from tapeline.session import reliable_checkpoint

# Producer retry policy, in seconds: initial backoff, maximum backoff and maximum added jitter.
FIRST_BACKOFF = 1.0
MAX_BACKOFF = 60.0
MAX_JITTER = 1.0
# The backoff resets after a connection attempt lasts this many seconds.
HEALTHY_SECONDS = 5.0
# Retry delays are logged to a tenth of a second, so the actual delay can be this much shorter.
ROUNDING_TOLERANCE = 0.05
# The chance of this many consecutive random jitter values being equal is about 1 in 100,000.
EQUAL_JITTER_THRESHOLD = 6


def audit_backoff(logs: DataFrame) -> DataFrame:
    """Summarize reconnect delays per process and count retry policy violations.

    A backoff is ``off_schedule`` unless it doubles the previous one, up to the maximum, or resets
    after a healthy attempt; a missing log line also shows up here. ``bad_jitter`` counts delays
    outside the allowed jitter range, and ``fixed_jitter`` flags jitter that never varies.
    ``unreadable`` reconnects are missing the backoff or the delay and are not validated.
    """
    retries = reliable_checkpoint(
        parse_log_events(logs, ["ws_reconnect"], numbers=["retry_in", "backoff"])
    )
    backoff = F.col("backoff")
    retry_delay = F.col("retry_in")
    is_readable = backoff.isNotNull() & retry_delay.isNotNull()
    process_keys = ["process_id", "config_id"]
    with_previous = Slices(retries, process_keys, ["logged_at", "line_id"]).scan(
        retries,
        before=previous(
            F.when(is_readable, F.struct(backoff, retry_delay, "logged_at"))
        ),
    )
    elapsed_seconds = (
        F.unix_micros("logged_at") - F.unix_micros("before.logged_at")
    ) / MICROS_PER_SECOND
    was_healthy = (
        elapsed_seconds - F.col("before.retry_in")
        >= HEALTHY_SECONDS - ROUNDING_TOLERANCE
    )
    uncapped_backoff = F.coalesce(F.col("before.backoff") * 2, F.lit(FIRST_BACKOFF))
    expected_backoff = F.least(uncapped_backoff, F.lit(MAX_BACKOFF))
    on_schedule = (backoff == expected_backoff) | (
        (backoff == FIRST_BACKOFF) & was_healthy
    )
    jitter = retry_delay - backoff
    is_fixed = (F.count(jitter) >= EQUAL_JITTER_THRESHOLD) & (
        F.max(jitter) - F.min(jitter) < ROUNDING_TOLERANCE
    )
    return with_previous.groupBy(*process_keys).agg(
        F.count("*").alias("reconnects"),
        F.sum(retry_delay).alias("waited_seconds"),
        F.max(backoff).alias("max_backoff"),
        F.count_if(is_readable & ~on_schedule).alias("off_schedule"),
        F.count_if(~retry_delay.between(backoff, backoff + MAX_JITTER)).alias(
            "bad_jitter"
        ),
        is_fixed.alias("fixed_jitter"),
        F.count_if(~is_readable).alias("unreadable"),
    )
