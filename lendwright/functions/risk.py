"""Derive risk buckets, expected loss and binary predictions from a probability of default (PD)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from lendwright.functions.scalar import column
from lendwright.schemas import EXPOSURE, PD

DEFAULT_CUTOFF = 0.5


@dataclass(frozen=True)
class RiskPolicy:
    """Risk bucket thresholds, labels from lowest to highest risk, and loss given default as a fraction of exposure."""

    thresholds: tuple[float, ...] = (0.05, 0.20)
    labels: tuple[str, ...] = ("Low", "Medium", "High")
    loss_given_default: float = 0.45

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.thresholds) + 1:
            raise ValueError("A policy needs one label more than it has thresholds.")
        if list(self.thresholds) != sorted(set(self.thresholds)):
            raise ValueError("Bucket thresholds must rise.")
        if not 0 <= self.loss_given_default <= 1:
            raise ValueError("The loss given default must lie from 0 to 1.")

    def bucket(self, pd: Column | str = PD) -> Column:
        """Return the label of the first threshold above the PD. A NULL PD maps to the highest-risk bucket."""
        bucket = lit(self.labels[-1])
        for threshold, label in reversed(list(zip(self.thresholds, self.labels))):
            bucket = when(column(pd) < threshold, label).otherwise(bucket)
        return bucket

    def expected_loss(
        self, pd: Column | str = PD, exposure: Column | str = EXPOSURE
    ) -> Column:
        """Return PD * loss given default * exposure, or NULL if the PD or exposure is NULL."""
        return column(pd) * self.loss_given_default * column(exposure)

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``risk_bucket`` and ``expected_loss``. The loss is NULL if there is no exposure column."""
        exposure = (
            EXPOSURE
            if EXPOSURE in map(str.lower, scores.columns)
            else lit(None).cast("double")
        )
        return scores.withColumns(
            {
                "risk_bucket": self.bucket(),
                "expected_loss": self.expected_loss(PD, exposure),
            }
        )


BASE_POLICY = RiskPolicy()


def predict_default(pd: Column | str = PD, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1 if the PD is at or above the cutoff, and 0 if it is below."""
    return (column(pd) >= cutoff).cast("bigint")
