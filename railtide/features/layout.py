"""Fixed feature layouts that keep encoding consistent between training and inference."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.constants import constant_array
from railtide.functions.hijri import PEAK_DAY_TAGS
from railtide.sources.schemas import TRAIN_DATE

# Day categories that get no indicator and so form the baseline.
BASELINE_CATEGORIES = ("Weekend National Day", "National Day", "Post Ramadan")


@dataclass(frozen=True)
class Indicators:
    """One-hot encoding of an SQL expression over a fixed list of values. Unlisted values encode as all zeros."""

    name: str
    source: str
    values: Sequence[int | str]
    prefixed: bool = True

    @property
    def features(self) -> list[str]:
        return [
            f"{self.name}_{value}" if self.prefixed else value for value in self.values
        ]

    def slot(self) -> Column:
        """Return the 1-based index of the row's value in ``values``, or 0 if it is not listed."""
        return F.array_position(constant_array(self.values), F.expr(self.source)).cast(
            "int"
        )

    def encode(self, weight: Column, data_type: str = "int") -> Column:
        """Return a one-hot array of ``data_type``, with ``weight`` at the index of the row's value."""
        index = self.slot()
        zero = F.lit(0).cast(data_type)
        size = len(self.values)
        one_hot = F.array_insert(
            F.array_repeat(zero, size - 1), index, weight.cast(data_type)
        )
        return F.when(index > 0, one_hot).otherwise(F.array_repeat(zero, size))


# The first weekday (Monday), month and week are the baselines.
WEEKDAYS = Indicators("weekday", f"weekday({TRAIN_DATE})", tuple(range(1, 7)))
MONTHS = Indicators("month", f"month({TRAIN_DATE})", tuple(range(2, 13)))
WEEKS = Indicators("week", "train_week_num", tuple(range(2, 54)))
PEAK_DAYS = Indicators("hijri", "hijri_day_tag", PEAK_DAY_TAGS, prefixed=False)


def build_category_indicators(daily_demand: DataFrame) -> Indicators:
    """Build indicators for the non-baseline day categories in the data, sorted by code point."""
    categories_df = daily_demand.select("day_category").filter(
        ~F.col("day_category").isin(*BASELINE_CATEGORIES)
    )
    distinct_rows = categories_df.distinct().collect()
    return Indicators(
        "category",
        "day_category",
        tuple(sorted(row.day_category for row in distinct_rows)),
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns followed by indicators scaled by the SQL expression ``weight``."""

    numeric: Sequence[str]
    indicators: Sequence[Indicators] = ()
    weight: str = "1"

    @property
    def features(self) -> list[str]:
        """The feature names, in the order produced by ``encode``."""
        return [
            *self.numeric,
            *(name for group in self.indicators for name in group.features),
        ]

    def encode(self) -> Column:
        """Encode a row's features as an array of doubles."""
        numeric_array = F.array(
            *(F.col(column).cast("double") for column in self.numeric)
        )
        return F.concat(
            numeric_array,
            *(group.encode(F.expr(self.weight), "double") for group in self.indicators),
        )

    def dot(self, coefs: Column) -> Column:
        """Compute the dot product of a row's features and ``coefs`` without building the feature vector."""
        terms = [
            F.col(column) * coefs[index] for index, column in enumerate(self.numeric)
        ]
        offset = len(self.numeric)
        for group in self.indicators:
            coef = F.when(
                group.slot() > 0, F.element_at(coefs, group.slot() + offset)
            ).otherwise(0)
            terms.append(coef * F.expr(self.weight))
            offset += len(group.values)
        return sum(terms)

    def to_json(self) -> dict:
        """Serialise the layout for saving with a model, including the feature names for readability."""
        return asdict(self) | {"features": self.features}

    @classmethod
    def from_json(cls, data: dict) -> "FeatureLayout":
        return cls(
            data["numeric"],
            [Indicators(**group) for group in data["indicators"]],
            data["weight"],
        )
