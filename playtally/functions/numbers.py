"""Metric rounding and formatting for the serving layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_metric(value: Column | str) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(value, 2)


def metric_text(value: Column | str) -> Column:
    """Format a rounded metric with one or two decimal places and no scientific notation: `180000.0`, `205714.29`."""
    return F.regexp_replace(
        round_metric(value).cast("decimal(38,2)").cast("string"), "0$", ""
    )
