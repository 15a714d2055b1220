"""Feature standardization using statistics fixed at training time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.models.design import INPUTS, NotEnoughData
from portpulse.models.moments import Moments


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores each input's training mean as an offset (``excess``) from its minimum (``low``).

    ``spread`` is the population standard deviation, or 1 for a constant input.
    """

    inputs: list[str]
    low: list[float]
    excess: list[float]
    spread: list[float]
    n_train: int
    n_varying: int

    @classmethod
    def from_moments(cls, moments: Moments, allow_empty: bool = False) -> Scaler:
        """Build a scaler for all columns in ``moments``."""
        if not moments.count and not allow_empty:
            raise NotEnoughData
        return cls(
            inputs=list(moments.columns),
            low=moments.low.tolist(),
            excess=moments.excess.tolist(),
            spread=np.where(moments.deviation > 0, moments.deviation, 1.0).tolist(),
            n_train=moments.count,
            n_varying=int(np.count_nonzero(moments.deviation)),
        )

    @property
    def center(self) -> list[float]:
        """The training means."""
        return np.add(self.low, self.excess).tolist()

    def scaled(self) -> list[Column]:
        """Return the standardized inputs as column expressions."""
        return [
            ((F.col(name) - minimum - mean_offset) / stddev).alias(
                f"z_{name.removeprefix('log_')}"
            )
            for name, minimum, mean_offset, stddev in zip(
                self.inputs, self.low, self.excess, self.spread, strict=True
            )
        ]


def fit_scaler(train_df: DataFrame, inputs: Sequence[str] = INPUTS) -> Scaler:
    """Fit a scaler on the training data."""
    return Scaler.from_moments(Moments.of(train_df, inputs))
