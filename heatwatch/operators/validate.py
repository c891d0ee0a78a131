"""Acceptance rule for landed HTTP results.

A response is accepted when its status is 200, its body is a JSON object and
every required value is present and non-null. Otherwise the first reason
that applies is reported, in this rank: transport_error (no status),
malformed_json (body empty or not a JSON object), http_error (status other
than 200), missing_field. Exact copies of a response (same run_id and
location_id) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType

from heatwatch.schemas import PAYLOAD

PAYLOAD_COL = "payload"
ACCEPTED = "accepted"
REJECTED = "rejected"
REASONS = ["transport_error", "malformed_json", "http_error", "missing_field"]
RESPONSE_KEY = ["run_id", "location_id"]


def parse_payload(body) -> Column:
    """The JSON values in a response body: a list of one if the body is one valid object.

    Read as an array, a body with text before or after its object, or with more than
    one, is told apart from a valid one, which a parse of a single object doesn't do.
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(F.concat(F.lit("["), col, F.lit("]")), ArrayType(PAYLOAD),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def primary_condition() -> Column:
    """The first element of ``weather``; null for an empty or absent array."""
    return F.get(F.col(f"{PAYLOAD_COL}.weather"), 0)


def required_values() -> list[Column]:
    p = PAYLOAD_COL
    first = primary_condition()
    return [
        F.col(f"{p}.coord.lat"), F.col(f"{p}.coord.lon"),
        F.col(f"{p}.main.temp"), F.col(f"{p}.main.feels_like"),
        F.col(f"{p}.main.temp_min"), F.col(f"{p}.main.temp_max"),
        F.col(f"{p}.main.humidity"), F.col(f"{p}.main.pressure"),
        first["main"], first["description"],
        F.col(f"{p}.wind.speed"), F.col(f"{p}.clouds.all"),
    ]


def is_json_object() -> Column:
    """Body parses as a JSON object (a type mismatch inside still counts as an object)."""
    return F.col(PAYLOAD_COL).isNotNull()


def reject_reason() -> Column:
    status = F.col("status")
    present = reduce(lambda a, b: a & b, [c.isNotNull() for c in required_values()])
    return (F.when(status.isNull(), F.lit(REASONS[0]))
            .when(~is_json_object(), F.lit(REASONS[1]))
            .when(status != 200, F.lit(REASONS[2]))
            .when(~present, F.lit(REASONS[3])))


def reject_message() -> Column:
    """The service's top-level message for http_error, the transport text for transport_error."""
    reason = F.col("reason")
    return (F.when(reason == REASONS[2], F.col(f"{PAYLOAD_COL}.message"))
            .when(reason == REASONS[0], F.col("error")))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``payload``, ``reason``, ``outcome`` and ``message`` to every landed row.

    The payload comes out of a one-element generator: filters on the
    verdict may not be pushed below a generator, so the body is parsed once
    per row instead of once per field a pushed-down filter would inline.
    An already classified frame is returned unchanged, so one persisted
    classification can feed quarantine, staging and counts.
    """
    if "outcome" in responses.columns and PAYLOAD_COL in responses.columns:
        return responses
    parsed = responses.select("*", F.explode(F.array(parse_payload("body"))).alias("_values"))
    only = F.when(F.size("_values") == 1, F.get("_values", 0))
    parsed = parsed.withColumn(PAYLOAD_COL, only).drop("_values")
    with_reason = parsed.withColumn("reason", reject_reason())
    return with_reason.select(
        "*",
        F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        reject_message().alias("message"))


VERDICT_COLUMNS = ["run_id", "location_id", "fetched_at", "outcome", "reason", "message"]


def validate(responses: DataFrame, keep_status: bool = False) -> DataFrame:
    """One verdict per distinct response: (run_id, location_id, fetched_at, outcome, reason, message).

    Classification is row-local; only the narrow verdict is shuffled to drop
    copies. ``keep_status`` also carries the HTTP status, which is enough to
    derive the quarantine table from the verdicts.
    """
    cols = VERDICT_COLUMNS + (["status"] if keep_status else [])
    return classify(responses).select(*cols).dropDuplicates(RESPONSE_KEY)


def accepted_rows(responses: DataFrame) -> DataFrame:
    """Accepted landed rows with the parsed payload kept; copies not yet removed."""
    return classify(responses).filter(F.col("outcome") == ACCEPTED)


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted responses, one per (run_id, location_id), with the parsed payload kept."""
    return accepted_rows(responses).dropDuplicates(RESPONSE_KEY)


def accepted_responses(responses: DataFrame) -> DataFrame:
    return accepted(responses).select("run_id", "location_id", "fetched_at", "status", "body")


def rejected(responses: DataFrame) -> DataFrame:
    """Rejected responses with reason and message, one per (run_id, location_id)."""
    rows = (classify(responses).filter(F.col("outcome") == REJECTED)
            .select("run_id", "location_id", "fetched_at", "status", "reason", "message"))
    return rows.dropDuplicates(RESPONSE_KEY)


def ingest_coverage(responses: DataFrame) -> DataFrame:
    """Per run: places requested, places accepted, and the difference."""
    flags = classify(responses).select(
        "run_id", "location_id", (F.col("outcome") == ACCEPTED).cast("int").alias("ok"))
    per_place = flags.groupBy(*RESPONSE_KEY).agg(F.max("ok").alias("ok"))
    per_run = per_place.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"), F.sum("ok").cast("long").alias("collected"))
    return per_run.select("run_id", "requested", "collected",
                          (F.col("requested") - F.col("collected")).alias("missing"))


def reject_reason_counts(responses: DataFrame) -> DataFrame:
    """Distinct rejected responses per run and reason."""
    return rejected(responses).groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("n"))
