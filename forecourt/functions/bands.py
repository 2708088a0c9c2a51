"""Price bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from forecourt.functions.numbers import is_finite


@dataclass(frozen=True)
class PriceBands:
    """Three price bands, labelled from lowest to highest. The middle band includes both edges."""

    lower_edge: float = 20000.0
    upper_edge: float = 50000.0
    labels: tuple[str, str, str] = ("bassa", "media", "alta")

    def of(self, price: Column | str) -> Column:
        """Return the band label for a price, or null if the price is not finite."""
        price = col(price) if isinstance(price, str) else price
        low, middle, high = self.labels
        label = (
            when(price > self.upper_edge, high)
            .when(price >= self.lower_edge, middle)
            .otherwise(low)
        )
        return when(is_finite(price), label)


DEFAULT_PRICE_BANDS = PriceBands()
CAPITALISED_PRICE_BANDS = PriceBands(labels=("Bassa", "Media", "Alta"))
