"""Checking decoded records against the stored tables' rules.

Each record gets ``violations``, the ordered list of rule codes it breaks,
and ``accepted`` (no violation).  Rejected records are kept, with their
codes, for a quarantine table instead of failing the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.numeric import to_cents
from payscope.schemas import LOCATION_TEXT_LIMIT, LOCATION_USER_LIMIT, MERCHANT_TEXT_LIMIT


def _code(condition: Column, code: str) -> Column:
    return F.when(condition, F.lit(code))


def _required_text(col: str, limit: int) -> list[Column]:
    c = F.col(col)
    return [F.when(c.isNull(), F.lit(f"{col}_missing"))
            .when(F.char_length(c) > limit, F.lit(f"{col}_too_long"))]


def merchant_violations(event_time: str = "event_time") -> Column:
    """Rule codes of the merchant table, in order; ``malformed`` stands alone."""
    amount = F.col("amount")
    checks = (_required_text("id", MERCHANT_TEXT_LIMIT)
              + _required_text("user_id", MERCHANT_TEXT_LIMIT)
              + [F.when(amount.isNull(), F.lit("amount_missing"))
                 .when(F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))),
                       F.lit("amount_not_finite"))
                 .when(to_cents(amount).isNull(), F.lit("amount_out_of_range"))]
              + _required_text("merchant_id", MERCHANT_TEXT_LIMIT)
              + [_code(F.col(event_time).isNull(), "timestamp_invalid")])
    return F.when(F.col("malformed"), F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(*checks)))


def location_violations() -> Column:
    """Rule codes of the location table: only length limits apply."""
    checks = [_code(F.char_length("user_id") > LOCATION_USER_LIMIT, "user_id_too_long"),
              _code(F.char_length("location") > LOCATION_TEXT_LIMIT, "location_too_long")]
    return F.when(F.col("malformed"), F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(*checks)))


def validate_rows(decoded: DataFrame, layout: str) -> DataFrame:
    """Add ``violations`` and ``accepted`` for the given layout."""
    codes = merchant_violations() if layout == "merchant" else location_violations()
    return (decoded.withColumn("violations", codes)
            .withColumn("accepted", F.size("violations") == 0))


def split_accepted(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` halves of a validated DataFrame."""
    return validated.where(F.col("accepted")), validated.where(~F.col("accepted"))
