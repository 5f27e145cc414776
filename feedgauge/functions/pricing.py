"""Rules that determine whether a quote counts as priced.

The rules only check for nulls: zero, negative and NaN prices pass, but an incomplete bid/ask pair
does not.
"""

from dataclasses import dataclass, replace

from feedgauge.functions.sql import all_present, any_present, is_in
from feedgauge.schemas import (
    BEST_PAIR,
    CLOSING_PAIR,
    CORE_PRICES,
    FUND_FIELDS,
    OFFICIAL_OPEN,
)


@dataclass(frozen=True)
class PriceGroup:
    """Price fields that make a quote usable, optionally restricted to certain asset classes."""

    fields: tuple[str, ...]
    needs_all: bool = False
    classes: tuple[str, ...] | None = None

    def applies_to(self, asset_class: str) -> bool:
        return self.classes is None or asset_class in self.classes

    def is_met(self) -> str:
        """Return a SQL predicate that tests whether a quote row satisfies the group."""
        has_prices = (
            all_present(*self.fields) if self.needs_all else any_present(*self.fields)
        )
        if self.classes is None:
            return has_prices
        return f"({is_in('asset_class', self.classes)} AND {has_prices})"


PriceRule = dict[str, PriceGroup]

DAILY_RULE: PriceRule = {
    "core": PriceGroup(CORE_PRICES),
    "closing_pair": PriceGroup(CLOSING_PAIR, needs_all=True),
    "best_pair": PriceGroup(BEST_PAIR, needs_all=True, classes=("actions", "fonds")),
    "official_open": PriceGroup(OFFICIAL_OPEN, classes=("actions", "fonds")),
    "fund_fields": PriceGroup(FUND_FIELDS, classes=("fonds",)),
}

# The monthly report accepts the best pair for indices too.
MONTHLY_RULE: PriceRule = {
    **DAILY_RULE,
    "best_pair": replace(DAILY_RULE["best_pair"], classes=None),
}


def is_priced(rule: PriceRule = DAILY_RULE) -> str:
    """Test whether a quote row satisfies any group of the rule. Never evaluates to null."""
    return "(" + " OR ".join(group.is_met() for group in rule.values()) + ")"


def get_price_fields(asset_class: str) -> list[str]:
    """Return the price fields that either report reads from an asset class's shards."""
    groups = [group for group in MONTHLY_RULE.values() if group.applies_to(asset_class)]
    return [field for group in groups for field in group.fields]
