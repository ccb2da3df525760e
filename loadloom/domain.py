"""Column names and constants for the load-forecasting domain."""

from dataclasses import dataclass

STATION = "station_ref_id"
POWER = "total_active_power"
NOT_USE_POWER = "not_use_power"

TARGETS = (POWER, NOT_USE_POWER)
WEATHER = ("temp", "humidity", "wind_speed")
MEASURES = (*TARGETS, *WEATHER)
READING_VALUES = (*MEASURES, "code")

# Struct column holding any additional numeric columns of a table, such as price or irradiance.
EXTRAS = "extras"

# Name prefix for each target's derived columns.
PREFIXES = {POWER: "power", NOT_USE_POWER: "not_use_power"}

READING_KEY = (STATION, "ts")
READING_ORDER = ("ts", "reading_id")
LOAD_ORDER = ("energy_date", "load_id")

# A step is one 15-minute interval.
STEP_MINUTES = 15
STEP_SECONDS = 60 * STEP_MINUTES
STEPS_PER_DAY = 96
HORIZON_DAYS = 7
STEPS_PER_WEEK = HORIZON_DAYS * STEPS_PER_DAY

# Enough for two samples with a one-week lookback and horizon: one for training and one for validation.
MIN_TRAINING_ROWS = 2 * STEPS_PER_WEEK + 1

# Defaults for columns that a station does not report.
WEATHER_DEFAULTS = {"temp": 25.0, "humidity": 60.0, "wind_speed": 5.0}
NOT_USE_SHARE = 0.7
UNKNOWN_CODE = 999

# Weight of horizon days 1 to 7, and of each target, in the training objective.
DAY_WEIGHTS = (1.0, 1.0, 1.3, 1.5, 1.2, 1.2, 1.2)
TARGET_WEIGHTS = {POWER: 1.0, NOT_USE_POWER: 0.7}

# Percentage errors are computed only where the actual load exceeds this threshold, in kW.
MAPE_FLOOR = 1.0

# Guards against division by zero.
EPSILON = 1e-6


@dataclass(frozen=True)
class Horizon:
    """A model's lookback and forecast lengths, in steps. Both must be whole days."""

    past_steps: int = STEPS_PER_WEEK
    future_steps: int = STEPS_PER_WEEK

    def __post_init__(self) -> None:
        if any(
            steps < STEPS_PER_DAY or steps % STEPS_PER_DAY
            for steps in (self.past_steps, self.future_steps)
        ):
            raise ValueError(
                f"Both lengths must be whole days of {STEPS_PER_DAY} steps: {self}"
            )

    @property
    def span(self) -> int:
        """Total number of rows in one sample."""
        return self.past_steps + self.future_steps

    @property
    def days(self) -> int:
        """Forecast length in days."""
        return self.future_steps // STEPS_PER_DAY


WEEK_HORIZON = Horizon()

# Columns that store a model's lookback and forecast lengths.
HORIZON_LENGTH_COLUMNS = ("past_steps", "future_steps")
