"""The three weather measures, and the renewable index derived from solar and wind."""

from collections.abc import Callable, Iterable
from typing import NamedTuple


class Measure(NamedTuple):
    """A measure's names in results, in the store and in the archive, and its physically plausible range."""

    label: str
    unit: str
    column: str
    variable: str
    lowest: int
    highest: int

    @property
    def mean(self) -> str:
        """The output column name for this measure's mean."""
        return f"avg_{self.label}_{self.unit}"

    @property
    def is_plausible(self) -> str:
        return f"({self.column} >= {self.lowest} AND {self.column} <= {self.highest})"


TEMPERATURE = Measure("temperature", "c", "temperature_c", "temperature_2m", -90, 60)
WIND = Measure("wind", "ms", "wind_speed_ms", "wind_speed_10m", 0, 75)
SOLAR = Measure("solar", "wm2", "solar_rad_wm2", "shortwave_radiation", 0, 1500)

MEASURES = (TEMPERATURE, WIND, SOLAR)
RESOURCES = (SOLAR, WIND)
MEASURE_COLUMNS = tuple(measure.column for measure in MEASURES)

WIND_WEIGHT = 100


def has(*measures: Measure) -> str:
    """Build a predicate that checks all the given measures are non-null."""
    return (
        "("
        + " AND ".join(f"{measure.column} IS NOT NULL" for measure in measures)
        + ")"
    )


def renewable_score(
    solar: str = SOLAR.mean,
    wind: str = WIND.mean,
    wind_weight: float | str = WIND_WEIGHT,
) -> str:
    """Compute solar radiation plus weighted wind speed, without unit conversion."""
    return f"({solar} + {wind_weight} * {wind})"


def unpivot_measures(
    measures: Iterable[Measure], **fields: Callable[[Measure], str]
) -> str:
    """Build a `stack` expression that emits one row per measure, with its label as `measure` and the given fields."""
    measures = list(measures)
    rows = [
        ", ".join([f"'{m.label}'", *(field(m) for field in fields.values())])
        for m in measures
    ]
    return (
        f"stack({len(measures)}, {', '.join(rows)}) AS (measure, {', '.join(fields)})"
    )
