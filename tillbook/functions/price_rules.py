"""Pricing policy thresholds and the four pricing rules, in priority order, as column expressions."""

from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import CENTS_TYPE

# Reason codes for rules 1 to 4.
REASONS = ("margin_floor", "overpriced", "underpriced", "stable")


@dataclass(frozen=True)
class PricingPolicy:
    """Thresholds and guardrails for the pricing rules. Percentages are given as fractions of 1.

    Attributes:
        margin_floor: Minimum margin. Rule 1 raises the price to reach it.
        overpriced_above: Rule 2 applies above this multiple of the competitor average.
        overpriced_target: Rule 2 lowers the price to this multiple of the competitor average.
        underpriced_below: Rule 3 applies below this multiple of the competitor average.
        underpriced_step: Rule 3 raises the price by this fraction.
        max_change: Maximum relative price change per cycle.
        price_war_drop: Competitor price cuts above this fraction are reviewed instead of matched.
        approval_top: Number of top products by revenue whose price changes need manual approval.
        weekly_categories: Volatile categories, repriced weekly. All others are repriced monthly.
    """

    margin_floor: Decimal = Decimal("0.25")
    overpriced_above: Decimal = Decimal("1.10")
    overpriced_target: Decimal = Decimal("1.05")
    underpriced_below: Decimal = Decimal("0.90")
    underpriced_step: Decimal = Decimal("0.08")
    max_change: Decimal = Decimal("0.12")
    price_war_drop: Decimal = Decimal("0.20")
    approval_top: int = 50
    weekly_categories: tuple[str, ...] = ("protein", "creatine")

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.type is Decimal and not isinstance(
                getattr(self, field.name), Decimal
            ):
                raise TypeError(
                    f"{field.name} must be a Decimal, so that comparisons are exact"
                )
        for name in (
            "margin_floor",
            "underpriced_step",
            "max_change",
            "price_war_drop",
        ):
            if not 0 <= getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 0 and below 1")
        if self.approval_top < 0:
            raise ValueError("approval_top must not be negative")

    def is_low_margin(self, price: Column, cost: Column) -> Column:
        """Check whether the margin is strictly below the floor; false if ``cost`` is null."""
        return F.coalesce(cost > price * (1 - self.margin_floor), F.lit(False))

    def is_overpriced(self, price: Column, competitor_price: Column) -> Column:
        """Check whether ``price`` is strictly above the band around the competitor price."""
        return price > competitor_price * self.overpriced_above

    def is_underpriced(self, price: Column, competitor_price: Column) -> Column:
        """Check whether ``price`` is strictly below the band around the competitor price."""
        return price < competitor_price * self.underpriced_below

    def floor_price(self, cost: Column) -> Column:
        """Return the minimum price that meets the margin floor, rounded up to the cent."""
        return F.ceil(cost.cast("decimal(24,12)") / (1 - self.margin_floor), 2)

    def lowest_allowed(self, price: Column) -> Column:
        """Return the minimum price allowed after one cycle, rounded up to the cent."""
        return F.ceil(price * (1 - self.max_change), 2)

    def highest_allowed(self, price: Column) -> Column:
        """Return the maximum price allowed after one cycle, rounded down to the cent."""
        return F.floor(price * (1 + self.max_change), 2)

    def rule_no(self, price: Column, cost: Column, competitor_price: Column) -> Column:
        """Return the number of the first matching rule, skipping rules whose inputs are null."""
        return (
            F.when(self.is_low_margin(price, cost), 1)
            .when(self.is_overpriced(price, competitor_price), 2)
            .when(self.is_underpriced(price, competitor_price), 3)
            .otherwise(4)
        )

    def target(self, price: Column, cost: Column, competitor_price: Column) -> Column:
        """Return the uncapped target price of the first matching rule, rounded to the cent."""
        lowered_price = F.round(competitor_price * self.overpriced_target, 2)
        raised_price = F.floor(price * (1 + self.underpriced_step), 2)
        return (
            F.when(self.is_low_margin(price, cost), self.floor_price(cost))
            .when(self.is_overpriced(price, competitor_price), lowered_price)
            .when(self.is_underpriced(price, competitor_price), raised_price)
            .otherwise(price)
        )

    def next_price(
        self, price: Column, cost: Column, competitor_price: Column
    ) -> Column:
        """Return the :meth:`target` price, clamped to the range allowed in one cycle."""
        capped_price = F.least(
            self.target(price, cost, competitor_price), self.highest_allowed(price)
        )
        return F.greatest(capped_price, self.lowest_allowed(price)).cast(CENTS_TYPE)


DEFAULT_POLICY = PricingPolicy()
