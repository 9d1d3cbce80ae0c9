"""Configuration for the two feature table variants: deployed and exploration."""

from dataclasses import dataclass

from kitchenwatch.schema import (
    CLOSED_OR_REOPENED,
    ESTABLISHMENT_ORDER,
    TIME_ORDER,
    VIOLATIONS_CITED,
)

# All features, in training order. Each variant excludes one of them.
FEATURES = (
    "score",
    "action",
    "num_inspections",
    "violation_percentage",
    "inspection_year",
    "inspection_month",
    "percentage_critical",
    "percentage_not_critical",
    "critical_to_non_critical_ratio",
    "boro",
    "cuisine_description",
    "dba",
    "zipcode",
    "prev_violation_code",
    "prev_critical",
    "violation_code_freq",
    "violation_code_freq_by_camis",
)
TEXT_FEATURES = (
    "action",
    "boro",
    "cuisine_description",
    "dba",
    "zipcode",
    "prev_violation_code",
    "prev_critical",
)


@dataclass(frozen=True)
class Variant:
    """Settings that differ between the feature table variants.

    Attributes:
        features: Model input columns, in training order.
        violation_phrases: A record counts as a violation if its action contains any of these.
        count_offset: Added to the count of prior records to compute ``num_inspections``.
        trims_rarity: Whether to drop code rarity outliers before computing the previous codes.
        mends_stripped_text: Whether text that equals ``nan`` only after stripping is also
            replaced with ``N/A``.
        holdout_order: Each name's last record in this sort order is held out for testing.
    """

    features: tuple[str, ...]
    violation_phrases: tuple[str, ...]
    count_offset: int
    trims_rarity: bool
    mends_stripped_text: bool
    holdout_order: tuple[str, ...]

    @property
    def text_features(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name in TEXT_FEATURES)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in TEXT_FEATURES)

    @property
    def columns(self) -> tuple[str, ...]:
        """Feature table columns: the record identifiers, the features and the target."""
        return ("row_id", "camis", "inspection_date", *self.features, "critical_flag")


DEPLOYED = Variant(
    features=tuple(name for name in FEATURES if name != "zipcode"),
    violation_phrases=(VIOLATIONS_CITED,),
    count_offset=-1,
    trims_rarity=False,
    mends_stripped_text=True,
    holdout_order=TIME_ORDER,
)
EXPLORATION = Variant(
    features=tuple(name for name in FEATURES if name != "action"),
    violation_phrases=(VIOLATIONS_CITED, CLOSED_OR_REOPENED),
    count_offset=0,
    trims_rarity=True,
    mends_stripped_text=False,
    holdout_order=ESTABLISHMENT_ORDER,
)
