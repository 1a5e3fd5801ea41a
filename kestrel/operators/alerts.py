"""Days on which a keyed daily series is far from its recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.windows import daily_totals


def unusual_days(
    rows: DataFrame,
    days: int = 28,
    least_days: int = 7,
    deviations: int = 3,
    key: str = "pcode",
    day: str = "event_date",
    value: str = "duration",
) -> DataFrame:
    """Days whose total differs from the mean of the ``days`` before by more than ``deviations`` standard deviations.

    Only days with a total count, and at least ``least_days`` of them must lie
    in the window.  With n days before, their sum S and their sum of squares Q,
    the test is ``(n total - S)^2 > deviations^2 (n Q - S^2)``: whole numbers
    throughout, so it has no rounding, also after a constant past.  The window
    runs over one row for each day, which the calendar bounds.
    """
    total = F.col("total").cast("decimal(19,0)")
    before = Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    seen = (
        daily_totals(rows, key, day, value)
        .where("n_values > 0")
        .select(
            key,
            day,
            "total",
            F.count("total").over(before).alias("n"),
            F.sum(total).over(before).cast("decimal(19,0)").alias("s"),
            F.sum((total * total).cast("decimal(38,0)")).over(before).alias("q"),
        )
        .where(F.col("n") >= least_days)
        .withColumn("spread", F.expr("cast(n * q as decimal(38,0)) - cast(s * s as decimal(38,0))"))
        .withColumn("gap", F.expr("cast(n * total - s as decimal(19,0))"))
    )
    n = F.col("n").cast("double")
    return seen.where(F.expr(f"cast(gap * gap as decimal(38,0)) > cast({deviations**2} * spread as decimal(38,0))")).select(
        key,
        day,
        F.col("total").alias("total_duration"),
        F.col("n").cast("int").alias("n_days"),
        (F.col("s").cast("double") / n).alias("mean_before"),
        (F.sqrt(F.col("spread").cast("double")) / n).alias("sd_before"),
    )
