"""Job settings. The defaults correspond to the weekly forecast."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any, Literal

from shelfcast.errors import SettingsError
from shelfcast.functions.periods import Calendar
from shelfcast.names import BASE_MODELS, STACKED_MODEL

# Lag feature offsets, in weeks.
LAGS = (1, 2, 3, 4, 6)

# How to handle rows with missing values.
MissingPolicy = Literal["drop", "zero"]

# Imputation rules for missing lags: the first rule whose substring appears in the column name applies.
FillRules = tuple[tuple[str, Literal["zero", "median"]], ...]
FILL_RULES: FillRules = (("item_cnt", "zero"), ("item_price", "median"))
PRODUCTION_FILL_RULES: FillRules = (
    ("item_cnt", "zero"),
    ("item_category_id", "zero"),
    ("item_price", "median"),
)


@dataclass(frozen=True)
class Weeks:
    """Week boundaries for the train, optional validation and holdout splits. All bounds are inclusive."""

    first_train: int = 26
    last_train: int = 110
    last_validation: int | None = 138
    holdout: int = 143

    def __post_init__(self) -> None:
        if self.last_train < self.first_train:
            raise SettingsError(
                f"the train range {self.first_train} to {self.last_train} is empty"
            )
        if self.last_validation is not None and self.last_validation <= self.last_train:
            raise SettingsError(
                f"the validation range {self.last_train + 1} to {self.last_validation} is empty"
            )
        if self.holdout <= self.last_labelled:
            raise SettingsError(
                f"holdout week {self.holdout} must follow week {self.last_labelled}"
            )

    @property
    def last_labelled(self) -> int:
        return self.last_train if self.last_validation is None else self.last_validation

    def up_to(self, week: int) -> "Weeks":
        """Return a split that trains on `first_train` through `week - 1` and forecasts `week`."""
        return Weeks(self.first_train, week - 1, None, week)


@dataclass(frozen=True)
class OutlierCaps:
    """Exclusive upper bounds for an order line. A cap of None, derived from empty input, filters out every line."""

    quantity: float | None = 30.0
    price: float | None = 10000.0


@dataclass(frozen=True)
class QuantileRule:
    """Derives outlier caps from the history: first a multiple of a quantity percentile, then a price percentile."""

    quantity_fraction: float = 0.99
    quantity_multiple: float = 3.0
    price_fraction: float = 0.95


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building model features from raw order lines. `narrow` rounds and downcasts them to smaller types."""

    weeks: Weeks = Weeks()
    lags: tuple[int, ...] = LAGS
    incomplete_orders: MissingPolicy = "drop"
    outliers: OutlierCaps | QuantileRule = OutlierCaps()
    fill_rules: FillRules = FILL_RULES
    calendar: Calendar = Calendar()
    narrow: bool = False

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags) < 1 or len(set(self.lags)) < len(self.lags):
            raise SettingsError(
                f"lags must be distinct and at least one week, not {self.lags}"
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Regularization uses `min_leaf_rows` instead of a penalty on leaf values."""

    trees: int = 10
    max_depth: int = 9
    learning_rate: float = 0.3
    subsample: float = 1.0
    min_leaf_rows: int = 20
    seed: int = 1
    bins: int = 32

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= 256 or not 0 <= self.max_depth <= 30:
            raise SettingsError("boosting needs 2 to 256 bins and a depth of 0 to 30")
        if min(self.trees, self.min_leaf_rows) < 1:
            raise SettingsError("boosting needs at least one tree and one row per leaf")
        if not (0 < self.learning_rate <= 2 and 0 < self.subsample <= 1):
            raise SettingsError(
                "boosting needs a positive learning rate of at most 2 and subsample of at most 1"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `block_rows` is the maximum row count of a node whose subtree is built in a single task. It does
    not affect the fitted model.
    """

    trees: int = 250
    max_depth: int = 30
    features_per_split: int = 3
    min_leaf_rows: int = 5
    min_split_rows: int = 12
    seed: int = 42
    bins: int = 32
    block_rows: int = 500_000

    def __post_init__(self) -> None:
        if not 4 <= self.bins <= 255 or self.max_depth > 255:
            raise SettingsError(
                "the forest needs 4 to 255 bins and a depth of at most 255"
            )
        if min(self.trees, self.features_per_split, self.min_leaf_rows) < 1:
            raise SettingsError(
                "the forest needs at least one tree, feature per split and row per leaf"
            )
        if self.block_rows < 100:
            raise SettingsError("the forest needs blocks of at least 100 rows")


@dataclass(frozen=True)
class ForecastSettings:
    """Model and feature settings for a forecast. The stacked model is fitted on `stack_split`."""

    features: FeatureSettings = FeatureSettings()
    models: tuple[str, ...] = (*BASE_MODELS, STACKED_MODEL)
    ridge_penalty: float = 1.0
    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    stack_split: Literal["train", "validation"] = "train"
    report_missing: bool = False

    def __post_init__(self) -> None:
        if not self.base_models or not set(self.models) <= {
            *BASE_MODELS,
            STACKED_MODEL,
        }:
            raise SettingsError(
                f"models must be some of {BASE_MODELS} and perhaps their stack, not {self.models}"
            )
        if self.ridge_penalty <= 0:
            raise SettingsError(
                f"the ridge penalty must be positive, not {self.ridge_penalty}"
            )

    @property
    def base_models(self) -> list[str]:
        return [name for name in BASE_MODELS if name in self.models]


# Settings for unattended runs: incomplete orders are kept and outlier caps need no manual tuning.
PRODUCTION_SETTINGS = ForecastSettings(
    features=FeatureSettings(
        incomplete_orders="zero",
        outliers=QuantileRule(),
        fill_rules=PRODUCTION_FILL_RULES,
    ),
    models=BASE_MODELS,
    report_missing=True,
)

# The weekly job runs across year boundaries, so its lags need continuous week numbers.
SERVING_SETTINGS = ForecastSettings(FeatureSettings(calendar=Calendar(continuous=True)))


@dataclass(frozen=True)
class ArrivalMonths:
    """Inclusive range of calendar months in which receipts are measured. Each bound can be any date in its month."""

    first: date = date(2020, 2, 1)
    last: date = date(2020, 4, 1)

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise SettingsError(
                f"the months {self.first:%Y-%m} to {self.last:%Y-%m} are an empty range"
            )

    @classmethod
    def before(cls, day: date, num_months: int = 3) -> "ArrivalMonths":
        """Return the `num_months` full months preceding the month that contains `day`."""
        return cls(
            _month_start_date(_to_month_index(day) - num_months),
            _month_start_date(_to_month_index(day) - 1),
        )

    @property
    def start(self) -> date:
        return self.first.replace(day=1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the last month."""
        return _month_start_date(_to_month_index(self.last) + 1)

    def each(self) -> list[date]:
        return [
            _month_start_date(index)
            for index in range(
                _to_month_index(self.first), _to_month_index(self.last) + 1
            )
        ]


def _to_month_index(day: date) -> int:
    return 12 * day.year + day.month - 1


def _month_start_date(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def apply_overrides[Settings](
    settings: Settings, overrides: Mapping[str, Any]
) -> Settings:
    """Return a copy of `settings` with nested overrides applied, such as `{"forest": {"trees": 100}}` from a TOML file."""
    current_values = {
        field.name: getattr(settings, field.name) for field in fields(settings)
    }
    if unknown_keys := sorted(set(overrides) - set(current_values)):
        raise SettingsError(
            f"{type(settings).__name__} has {', '.join(current_values)}, but no {', '.join(unknown_keys)}"
        )
    new_values = {
        name: (
            apply_overrides(current_values[name], value)
            if is_dataclass(current_values[name])
            else _lists_to_tuples(value)
        )
        for name, value in overrides.items()
    }
    return replace(settings, **new_values)


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
