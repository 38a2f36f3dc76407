"""The raw weekly jobless-claims file.

Each line holds an area code as typed, the week-ending date as text, the claims
of that week, and the quarter the line belongs to. Codes are normalized
(trimmed, upper-cased) before anything else, and lines that are identical after
that count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null, normalize_code, parse_ymd, quarter_start

CLAIM_COLUMNS = (
    "area_code",
    "week_text",
    "initial_claims",
    "quarter_text",
    "quarter_start_text",
    "footnote",
)


def normalized_lines(claim_weeks: DataFrame) -> DataFrame:
    """Claim lines with normalized area codes, each distinct line once."""
    return claim_weeks.select(
        normalize_code("area_code").alias("area_code"),
        *[c for c in CLAIM_COLUMNS if c != "area_code"],
    ).distinct()


def quarterly_mean(claim_weeks: DataFrame) -> DataFrame:
    """Mean weekly claims per (area_code, quarter_start).

    The quarter comes from the line's own quarter-start text; lines without a
    valid one are dropped. NaN claims are skipped like nulls, and quarters with
    no value are absent.
    """
    lines = normalized_lines(claim_weeks)
    lines = lines.select(
        "area_code",
        parse_ymd("quarter_start_text").alias("quarter_start"),
        nan_to_null("initial_claims").alias("initial_claims"),
    ).where(F.col("quarter_start").isNotNull())
    return (
        lines.groupBy("area_code", "quarter_start")
        .agg(F.avg("initial_claims").alias("weekly_claims"))
        .where(F.col("weekly_claims").isNotNull())
    )


def validate_weeks(claim_weeks: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claim lines into typed weekly rows and a quarantine.

    Returns ``(weekly, quarantine)``. Identical lines need no separate pass:
    the per-week maximum already counts them once. A line is valid when its normalized code
    is a known area and its week text is a real year-month-day date. Weekly rows
    are unique on (area_code, week_end); differing valid lines for one key keep
    the largest claims, nulls last. The quarantine holds each failing line with
    its ``reason``: ``unknown_area`` or ``bad_week`` (the first that applies).
    """
    known = areas.select(F.col("area_code").alias("_known_code")).distinct()
    lines = claim_weeks.select(
        normalize_code("area_code").alias("area_code"),
        *[c for c in CLAIM_COLUMNS if c != "area_code"],
    ).withColumn("week_end", parse_ymd("week_text"))
    checked = lines.join(known, lines["area_code"] == known["_known_code"], "left")
    reason = (
        F.when(F.col("_known_code").isNull(), F.lit("unknown_area"))
        .when(F.col("week_end").isNull(), F.lit("bad_week"))
    )
    checked = checked.withColumn("reason", reason).drop("_known_code")
    valid = checked.where(F.col("reason").isNull())
    weekly = valid.groupBy("area_code", "week_end").agg(
        F.max(nan_to_null("initial_claims")).alias("initial_claims")
    )
    weekly = weekly.withColumn("quarter_start", quarter_start("week_end"))
    quarantine = checked.where(F.col("reason").isNotNull()).select(*CLAIM_COLUMNS, "reason")
    return weekly, quarantine
