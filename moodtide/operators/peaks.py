"""Z-score peak detection for daily metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A peak is more than this many sample standard deviations above the mean.
PEAK_STDDEVS = 2.0

# Prevents floating-point error from flagging a value that is exactly at the threshold.
_Z_TOLERANCE = 1e-12


def flag_peaks(
    daily: DataFrame,
    metric: str,
    series: Sequence[str] = (),
    z_cutoff: float = PEAK_STDDEVS,
) -> DataFrame:
    """Add ``threshold``, ``z_score`` and ``is_peak`` to a table with one row per ``date`` (and ``series``).

    A row with a null date contributes to the mean and standard deviation but is never a peak. A single-day series has
    a null threshold. The window holds one row per calendar day, regardless of tweet volume.
    """
    window = Window.partitionBy(*series)
    mean = F.avg(metric).over(window)
    stddev = F.stddev_samp(metric).over(window)
    scored = daily.withColumns(
        {
            "threshold": mean + z_cutoff * stddev,
            "z_score": F.try_divide(F.col(metric) - mean, stddev),
        }
    )
    is_peak = F.col("date").isNotNull() & (F.col("z_score") > z_cutoff + _Z_TOLERANCE)
    return scored.withColumn("is_peak", F.coalesce(is_peak, F.lit(False)))
