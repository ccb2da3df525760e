"""Per-station week-ahead model: ``forecast = level * day factor * calendar shape``, for both targets.

* The *shape* is the station's relative load profile by calendar cell (a quarter hour of a weekday or a holiday).
* The *level* is a robust ratio of load to shape over the lookback window. It has no fitted parameters, so the
  model adapts when the load of a station, or in a request, has drifted since training.
* The *day factor* corrects each horizon day and is linear in the selected features at the forecast origin.

Shapes and day factors are fitted by penalized least squares. They depend on the data only through
:class:`Sums`, which are additive across blocks of rows, so no task needs a station's full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, field, replace

import numpy as np

from loadloom.domain import STEPS_PER_DAY, DAY_WEIGHTS, TARGETS, Horizon
from loadloom.models.kernels import Record, power_of_two_scales, window_sums
from loadloom.models.training_table import NUM_CALENDAR_CELLS, HOLIDAY_DAY_TYPE
from loadloom.operators.decomposition import DECOMPOSITION_FEATURES
from loadloom.operators.features import CODE_PREFIX, PREVIOUS_FEATURES

# Clipping limits for the day factor's relative correction and for input z-scores.
MAX_CORRECTION = 0.3
_MAX_DEVIATIONS = 3.0

_HARMONICS = 12
_NUM_FOURIER_TERMS = 1 + 2 * _HARMONICS
_FIRST_NON_WORKDAY = 5
_FOURIER_PENALTY = 0.3
_WEEKDAY_PENALTY = 200.0
_MIN_PROFILE_VALUE = 1e-3

# Number of inputs that precede the features in the sufficient statistics: the intercept and both targets.
LEADING_INPUTS = 1 + len(TARGETS)

# Schema of a serialized model.
MODEL_FIELDS = {
    "past_steps": "int",
    "future_steps": "int",
    "features": "array<struct<name: string, mean: double, std: double>>",
    "lower_bounds": "array<double>",
    "upper_bounds": "array<double>",
    "target_means": "array<double>",
    "target_stds": "array<double>",
    "shapes": "array<double>",
    "slopes": "array<double>",
}


def _once(compute: Callable) -> property:
    """Like ``cached_property``, but without the lock that prevents pickling the class for tasks before Python 3.12."""

    def get(stats: Sums):
        if compute.__name__ not in stats._known:
            stats._known[compute.__name__] = compute(stats)
        return stats._known[compute.__name__]

    return property(get, doc=compute.__doc__)


@dataclass(frozen=True)
class Sums:
    """Sufficient statistics of a station's training samples.

    ``bounds`` holds the winsorization bounds of the targets and then the features, used to scale them before summing.
    ``cells`` holds the weights and then the weighted relative loads, per target and calendar cell. Derived values are
    cached and reused across all of a station's trials.
    """

    names: Sequence[str]
    bounds: np.ndarray
    horizon: Horizon
    cells: np.ndarray
    gram: np.ndarray
    cross: np.ndarray
    _known: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def over(
        cls,
        names: Sequence[str],
        bounds: np.ndarray,
        horizon: Horizon,
        flat: np.ndarray | None = None,
    ) -> Sums:
        """Unpack the statistics for these features from ``flat``, or initialize them to zero if it is omitted."""
        n_inputs = LEADING_INPUTS + len(names)
        array_shapes = [
            (2, len(TARGETS), NUM_CALENDAR_CELLS),
            (n_inputs, n_inputs),
            (n_inputs, len(TARGETS) * horizon.days),
        ]
        cells, gram, cross = map(np.zeros, array_shapes)
        if flat is not None:
            tril_mask = np.tri(n_inputs, dtype=bool)
            cells.ravel()[:], gram[tril_mask], cross.ravel()[:] = np.split(
                flat, [cells.size, len(flat) - cross.size]
            )
            gram.T[tril_mask] = gram[tril_mask]
        return cls(names, bounds.reshape(2, -1), horizon, cells, gram, cross)

    @property
    def flat(self) -> np.ndarray:
        """All statistics as one array, additive across blocks. Stores only the symmetric ``gram``'s lower triangle."""
        return np.concatenate(
            [
                self.cells.ravel(),
                self.gram[np.tri(len(self.gram), dtype=bool)],
                self.cross.ravel(),
            ]
        )

    @_once
    def units(self) -> np.ndarray:
        """The scale factor of each input, including the intercept."""
        return np.append(1.0, power_of_two_scales(self.bounds))

    @_once
    def moments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each input's mean, standard deviation and correlation with total load. The last two are 0 for constants."""
        second_moments = self.gram / max(self.gram[0, 0], 1.0)
        covariance = second_moments - np.outer(second_moments[0], second_moments[0])
        variance = np.diag(covariance)
        stds = np.sqrt(
            np.where(variance > 1e-12 * np.diag(second_moments), variance, 0.0)
        )
        scale = stds * stds[1]
        return (
            second_moments[0] * self.units,
            stds * self.units,
            _safe_divide(covariance[1], scale),
        )

    @_once
    def ranking(self) -> list[str]:
        """Feature names sorted by descending absolute correlation with total load, with ties broken by name."""
        abs_correlations = np.abs(self.moments[2][LEADING_INPUTS:]).round(9)
        return [
            name for _, name in sorted(zip((-abs_correlations).tolist(), self.names))
        ]

    @_once
    def shapes(self) -> np.ndarray:
        """The load profiles fitted to the calendar cell sums."""
        return smooth_shapes(self.cells)

    def decomposed(
        self, features: Sequence[Record]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the eigenvalues, eigenvectors and projected right-hand side of these features' normal equations."""
        cache_key = tuple(tuple(feature.values()) for feature in features)
        if cache_key not in self._known:
            gram, rhs = _standardize_normal_equations(self, features)
            eigenvalues, eigenvectors = np.linalg.eigh(gram)
            self._known[cache_key] = eigenvalues, eigenvectors, eigenvectors.T @ rhs
        return self._known[cache_key]


@dataclass(frozen=True)
class WeekModel:
    """A fitted model: window lengths, selected features with scalers and bounds, target scalers, shapes and slopes."""

    past_steps: int
    future_steps: int
    features: Sequence[Record]
    lower_bounds: np.ndarray
    upper_bounds: np.ndarray
    target_means: np.ndarray
    target_stds: np.ndarray
    shapes: np.ndarray
    slopes: np.ndarray

    @classmethod
    def fit(
        cls, stats: Sums, params: Record, ranking: Sequence[str] | None = None
    ) -> WeekModel:
        """Fit a model on the ``top_k`` features of ``ranking`` (default: by correlation) plus ``PREVIOUS_FEATURES``."""
        means, stds, _ = stats.moments
        index_by_name = {
            name: LEADING_INPUTS + index for index, name in enumerate(stats.names)
        }
        ranking = ranking or stats.ranking
        candidates = index_by_name.keys() - (
            () if params["use_stl"] else DECOMPOSITION_FEATURES
        )
        selected = {
            *[name for name in ranking if name in candidates][: params["top_k"]],
            *PREVIOUS_FEATURES,
        }
        features = [
            {
                "name": name,
                "mean": means[index_by_name[name]],
                "std": stds[index_by_name[name]],
            }
            for name in ranking
            if name in selected
        ]
        eigenvalues, eigenvectors, projected_rhs = stats.decomposed(features)
        penalties = params["penalty"] / loss_weights(
            params, DAY_WEIGHTS, stats.horizon.days
        )
        slopes = eigenvectors @ (projected_rhs / (eigenvalues[:, None] + penalties))
        window_lengths = astuple(stats.horizon)
        target_slice = slice(1, LEADING_INPUTS)
        bounds = stats.bounds[
            :, [index_by_name[feature["name"]] - 1 for feature in features]
        ]
        return cls(
            *window_lengths,
            features,
            *bounds,
            means[target_slice],
            stds[target_slice],
            stats.shapes,
            slopes,
        )

    @classmethod
    def from_record(cls, record: Record) -> WeekModel:
        """Deserialize a model from a row with the ``MODEL_FIELDS`` columns."""
        flat = cls(*(record[name] for name in MODEL_FIELDS))
        return replace(
            flat,
            shapes=flat.shapes.reshape(-1, NUM_CALENDAR_CELLS),
            slopes=flat.slopes.reshape(len(flat.features), -1),
        )

    def to_record(self) -> dict:
        """Serialize the model to a dict keyed by ``MODEL_FIELDS``."""
        return {
            **vars(self),
            "shapes": self.shapes.ravel(),
            "slopes": self.slopes.ravel(),
        }

    def epochs(
        self,
        stats: Sums,
        params: Record,
        day_weights: Sequence[float],
        learning_rate: float,
    ) -> Iterator[WeekModel]:
        """Yield this model, then the updated model after each full-batch gradient step on the new ``stats``.

        Steps are preconditioned by the Hessian of the most heavily weighted day, so each day updates in proportion to
        its weight and any learning rate up to 1 is stable. Features and scalers stay fixed.
        """
        gram, rhs = _standardize_normal_equations(stats, self.features)
        weights = loss_weights(params, day_weights, stats.horizon.days)
        penalty = params["penalty"]
        step_matrix = learning_rate * np.linalg.inv(
            weights.max() * gram + penalty * np.eye(len(gram))
        )
        model, fitted_profiles = self, stats.shapes
        while True:
            yield model
            gradient = weights * (gram @ model.slopes - rhs) + penalty * model.slopes
            profiles = model.shapes + learning_rate * (fitted_profiles - model.shapes)
            model = replace(
                model, shapes=profiles, slopes=model.slopes - step_matrix @ gradient
            )

    def encode(self, names: Sequence[str], values: np.ndarray) -> np.ndarray:
        """Select, clip and standardize the model's features, in model order. Missing values are returned as NaN."""
        index_by_name = {name: index for index, name in enumerate(names)}
        padded = np.column_stack(
            [values, np.full(len(values), np.nan), np.zeros(len(values))]
        )
        indices = [
            index_by_name.get(name, -1 if name.startswith(CODE_PREFIX) else -2)
            for name in _feature_names(self.features)
        ]
        means, stds = _feature_scalers(self.features)
        clipped = padded[:, indices].clip(self.lower_bounds, self.upper_bounds)
        return np.clip(
            (clipped - means) / np.where(stds > 0, stds, np.inf),
            -_MAX_DEVIATIONS,
            _MAX_DEVIATIONS,
        )

    def day_levels(
        self, encoded: np.ndarray, loads: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the load profile multipliers for consecutive origins, indexed by (target, origin, day).

        ``loads`` and ``cells`` must start with the first origin's lookback window. Missing inputs are treated as 0.
        """
        imputed = np.nan_to_num(encoded) if np.isnan(encoded).any() else encoded
        corrections = np.clip(imputed @ self.slopes, -MAX_CORRECTION, MAX_CORRECTION)
        factors = 1 + corrections.reshape(len(encoded), len(TARGETS), -1).transpose(
            1, 0, 2
        )
        lookback = slice(len(encoded) + self.past_steps - 1)
        profiles = self.shapes[:, cells[lookback]]
        levels = [
            origin_levels(load[lookback], profile, self.past_steps)
            for load, profile in zip(loads, profiles)
        ]
        return np.array(levels)[:, :, None] * factors


def loss_weights(
    params: Record, day_weights: Sequence[float], n_days: int
) -> np.ndarray:
    """Return the loss weight per target and horizon day. Days beyond ``day_weights`` reuse its last value."""
    per_day = np.take(day_weights, range(n_days), mode="clip")
    return np.outer(
        [params["power_weight"], params["not_use_power_weight"]], per_day
    ).ravel()


def origin_levels(load: np.ndarray, profile: np.ndarray, past_steps: int) -> np.ndarray:
    """Return each lookback window's level: the mean of its median daily ratio over all days and over the last three."""
    ratios = daily_ratios(load, profile, past_steps)
    return (_row_medians(ratios) + _row_medians(ratios[:, -3:])) / 2


def daily_ratios(load: np.ndarray, profile: np.ndarray, width: int) -> np.ndarray:
    """Return the daily load-to-profile ratios of each sliding window of ``width`` rows, indexed by window start."""
    ratios = np.maximum(window_sums(load, STEPS_PER_DAY), 0.0) / window_sums(
        profile, STEPS_PER_DAY
    )
    return np.lib.stride_tricks.sliding_window_view(ratios, width - STEPS_PER_DAY + 1)[
        :, ::STEPS_PER_DAY
    ]


def smooth_shapes(cell_sums: np.ndarray) -> np.ndarray:
    """Fit a smooth load profile per target to each cell's weighted relative loads. Without data, it is flat."""
    profiles = []
    for weights, weighted_loads in zip(*cell_sums):
        penalized_gram = _basis_gram_matrix(weights) + np.diag(_BASIS_PENALTIES)
        profiles.append(
            1
            + _BASIS
            @ np.linalg.solve(penalized_gram, _BASIS.T @ (weighted_loads - weights))
        )
    return np.maximum(profiles, _MIN_PROFILE_VALUE)


def _basis_gram_matrix(weights: np.ndarray) -> np.ndarray:
    """Compute the basis' weighted Gram matrix. Fourier terms repeat daily, so weights are summed across days first."""
    weights_by_day_type = weights.reshape(-1, STEPS_PER_DAY)
    fourier_terms = _BASIS[:STEPS_PER_DAY, :_NUM_FOURIER_TERMS]
    gram = np.empty((len(_BASIS_PENALTIES),) * 2)
    for size, day_weights in (
        (2 * _NUM_FOURIER_TERMS, weights_by_day_type[_FIRST_NON_WORKDAY:]),
        (_NUM_FOURIER_TERMS, weights_by_day_type),
    ):
        gram[:size, :size] = np.tile(
            (fourier_terms.T * day_weights.sum(axis=0)) @ fourier_terms,
            (size // _NUM_FOURIER_TERMS,) * 2,
        )
    offset_products = (
        weights_by_day_type[:, None] @ _BASIS.reshape(*weights_by_day_type.shape, -1)
    )[:, 0]
    gram[2 * _NUM_FOURIER_TERMS :], gram[:, 2 * _NUM_FOURIER_TERMS :] = (
        offset_products,
        offset_products.T,
    )
    return gram


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Return each row's median. With few columns, a vectorized partial bubble sort is faster than per-row selection."""
    columns = list(values.T)
    for last in reversed(range((len(columns) - 1) // 2, len(columns))):
        for index in range(last):
            pair = columns[index : index + 2]
            columns[index : index + 2] = np.minimum(*pair), np.maximum(*pair)
    return (columns[(len(columns) - 1) // 2] + columns[len(columns) // 2]) / 2


def _build_profile_basis() -> tuple[np.ndarray, np.ndarray]:
    """Build the basis and its penalties: daily Fourier terms for all days and non-workdays, plus day type offsets."""
    day_type, step = np.divmod(np.arange(NUM_CALENDAR_CELLS), STEPS_PER_DAY)
    orders = np.arange(1, _HARMONICS + 1)
    angles = np.outer(step * 2 * np.pi / STEPS_PER_DAY, orders)
    fourier_terms = np.column_stack(
        [np.ones(NUM_CALENDAR_CELLS), np.sin(angles), np.cos(angles)]
    )
    fourier_penalties = _FOURIER_PENALTY * np.concatenate([[0.1], orders, orders])
    one_hot = np.eye(HOLIDAY_DAY_TYPE + 1)
    basis = np.column_stack(
        [
            fourier_terms,
            fourier_terms * (day_type >= _FIRST_NON_WORKDAY)[:, None],
            one_hot[day_type],
        ]
    )
    return basis, np.concatenate(
        [fourier_penalties, fourier_penalties, np.full(len(one_hot), _WEEKDAY_PENALTY)]
    )


_BASIS, _BASIS_PENALTIES = _build_profile_basis()


def _feature_names(features: Sequence[Record]) -> list[str]:
    return [feature["name"] for feature in features]


def _feature_scalers(features: Sequence[Record]) -> np.ndarray:
    return np.array([(feature["mean"], feature["std"]) for feature in features]).T


def _safe_divide(values: np.ndarray, stds: np.ndarray) -> np.ndarray:
    """Divide by ``stds``, returning 0 for constant inputs so that they have no effect."""
    return np.divide(values, stds, out=np.zeros_like(stds), where=stds > 0)


def _standardize_normal_equations(
    stats: Sums, features: Sequence[Record]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normal equations for standardized features. A day's samples overlap heavily, so they count as one.

    Weather codes missing from ``stats`` are treated as never observed. Other missing features are mean-imputed.
    """
    means, stds = _feature_scalers(features)
    index_by_name = {
        name: LEADING_INPUTS + index for index, name in enumerate(stats.names)
    }
    indices = np.array(
        [index_by_name.get(name, 0) for name in _feature_names(features)]
    )
    is_known = (indices > 0) | [
        name.startswith(CODE_PREFIX) for name in _feature_names(features)
    ]
    transform = np.zeros((len(stats.gram), len(features)))
    transform[indices, np.arange(len(indices))] = _safe_divide(
        stats.units[indices], stds
    )
    transform[0] = -_safe_divide(means, stds) * is_known
    return (
        transform.T @ stats.gram @ transform / STEPS_PER_DAY,
        transform.T @ stats.cross / STEPS_PER_DAY,
    )
