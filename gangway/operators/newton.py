"""Newton solver for logistic regression, updating coefficients from each pass's Spark aggregates.

A single outlier can dominate a column's Fisher information, so steps barely reduce the loss even
far from the optimum. A small improvement is therefore not treated as convergence while margins are
still changing. The outlier's margin grows until it saturates, after which the row is excluded from
the aggregates.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from gangway.operators.logistic import Design, LogisticModel

MAX_PASSES = 100

# A row classified correctly by this margin is saturated: its loss is below rounding error.
SATURATION = 36.0

# Key for the gradient in ``EliminatedBlock.products``.
GRADIENT = ""

# Eigenvalues of the scaled information matrix below this cutoff are treated as zero.
_RANK_CUTOFF = 1e-12
# A relative increase in the objective below this is summation error, not an overshoot.
_SUMMATION_TOLERANCE = 1e-10
# A term is negligible for rows whose margins it changes by no more than this.
_NEGLIGIBLE_THRESHOLD = 1e-8
# Rescale a column once its maximum magnitude differs from its divisor by more than this factor.
_UNIT_RANGE = 1e100

# Aggregates for one model and one combination of categories.
Cell = Mapping[str, Any]


@dataclass(frozen=True)
class Precision:
    """Convergence tolerances. A fit stops once a step changes all margins by less than ``margin``.

    It also stops once a short step improves the loss by less than ``mean_loss`` per row. The final
    step is still applied, leaving an error of roughly the square of its size.
    """

    margin: float = 1e-3
    mean_loss: float = 0.0


EXACT_COEFFICIENTS = Precision()
EXACT_STANDARD_ERRORS = Precision(margin=1e-6)
EXACT_LOSS = Precision(mean_loss=1e-9)


@dataclass(frozen=True)
class Fit:
    """A fitted model and its training diagnostics.

    ``is_unique`` is false under collinearity or complete or quasi-complete separation, to within
    double precision. The model then approaches the minimum loss, but some of its coefficients are
    not identifiable. It is also false if the fit reached ``MAX_PASSES`` without converging.

    ``information`` and ``errors`` are ordered like ``model.terms()``. Losses are means and exclude
    the penalty.
    """

    model: LogisticModel
    n_rows: int
    log_loss: float
    is_unique: bool
    information: np.ndarray
    errors: tuple[float, ...]
    loss_by_pass: tuple[float, ...]

    def standard_errors(self) -> dict[str, float | None]:
        """Return the standard error of each term. All values are None if the fit is not unique."""
        terms = self.model.terms()
        return dict(zip(terms, self.errors)) if self.is_unique else dict.fromkeys(terms)


@dataclass(frozen=True)
class EliminatedBlock:
    """Summary of the categorical effects that are solved in Spark.

    ``products`` is their contribution to the Schur complement, keyed by pair of term names.
    """

    penalty: float = 0.0
    longest_step: float = 0.0
    is_determined: bool = True
    products: Mapping[tuple[str, str], float] = field(default_factory=dict)


@dataclass(frozen=True)
class _ObjectiveState:
    """The objective at a coefficient vector, with derivatives in the solver's scaled units."""

    coefficients: np.ndarray
    objective: float
    loss: float
    slope: np.ndarray
    curvature: np.ndarray
    scale: np.ndarray
    extent: np.ndarray
    eliminated: EliminatedBlock


class NewtonSearch:
    """Solver state for one model.

    Call ``advance`` with cells aggregated at the current ``model`` until ``result`` is set.

    ``agg_design`` is the design used to aggregate the cells; it includes the features of
    ``design``. Each feature must be divided by its entry in ``units`` before products are summed.
    The initial cells are aggregated at ``start``, or at zero if it is omitted. A penalty requires
    starting at zero. ``prior`` is the information matrix from earlier data, which regularizes the
    coefficients towards ``start``.
    """

    def __init__(
        self,
        design: Design,
        agg_design: Design,
        cells: Sequence[Cell],
        precision: Precision,
        start: LogisticModel | None = None,
        prior: np.ndarray | None = None,
    ):
        self.result: Fit | None = None
        # Whether the last pass produced a new best iterate, and the current step size multiplier.
        self.improved, self.share = False, 0.0
        self._design = design
        self._positions = [
            1 + agg_design.numeric.index(name) for name in design.numeric
        ]
        self._categories = {
            name: _sort_categories_by_frequency(cells, name)
            for name in design.categorical
        }
        self._n_indicators = 1 + sum(
            len(values) - 1 for values in self._categories.values()
        )
        self._n_rows = sum(cell["n_rows"] for cell in cells)
        self._precision = precision

        if not np.isfinite([cell["extent"] for cell in cells]).all():
            raise ValueError(
                f"{design.label} must be 0 or 1, and {design.numeric} must be finite"
            )
        self._whole_extent = self._extent(cells)
        self._units = np.ones(len(self._whole_extent))
        self._anchor = (
            self._coefficients(start) if start else np.zeros(len(self._units))
        )
        self._pull, self._pull_units = prior, self._units
        self._candidate, self._best = self._anchor, None
        self._last_step = self._step = np.zeros(len(self._units))
        self._leap, self._is_holding = SATURATION, False
        self._losses: list[float] = []

    @property
    def model(self) -> LogisticModel:
        """The candidate model to evaluate in the next pass."""
        values = iter(self._candidate.tolist())
        intercept = next(values)
        effects = {
            column: {
                **{category: next(values) for category in non_baseline},
                baseline: 0.0,
            }
            for column, (*non_baseline, baseline) in self._categories.items()
        }
        return LogisticModel(
            intercept, dict(zip(self._design.numeric, values)), effects
        )

    @property
    def units(self) -> dict[str, float]:
        """Scaling divisors for features whose squares would overflow or underflow."""
        units = zip(self._design.numeric, self._units[self._n_indicators :].tolist())
        return {name: unit for name, unit in units if unit != 1}

    def move(self) -> dict[str, float]:
        """Return each term's change from the best iterate to ``model``, scaled by ``units``."""
        origin = self._best.coefficients if self._best else self._candidate
        return dict(
            zip(self.model.terms(), ((self._candidate - origin) * self._units).tolist())
        )

    def covariance(self) -> np.ndarray:
        """Return the inverse Hessian at the best iterate, in ``units``."""
        return _pseudo_invert(self._best.curvature, self._best.scale)[0]

    def advance(
        self, cells: Sequence[Cell], eliminated: EliminatedBlock = EliminatedBlock()
    ) -> None:
        """Take a Newton step, or backtrack if the previous step overshot."""
        if sum(cell["n_rows"] for cell in cells) != self._n_rows:
            raise RuntimeError(
                "the training rows changed between two passes of the fit"
            )
        loss = sum(cell["loss"] for cell in cells)
        extent = self._extent(cells)
        self._losses.append(loss / self._n_rows)
        self._whole_extent = np.maximum(self._whole_extent, extent)
        objective = loss + self._penalty(self._candidate) + eliminated.penalty
        log_ratio = np.abs(
            np.log(np.where(extent > 0, extent, self._units)) - np.log(self._units)
        )

        self.improved = False
        best = self._best
        if best and not objective <= best.objective + _SUMMATION_TOLERANCE * max(
            best.objective, 1
        ):
            self._retreat(min(cell["worst"] for cell in cells))
        elif log_ratio.max() > np.log(_UNIT_RANGE):
            self._units = np.where(log_ratio > np.log(_UNIT_RANGE), extent, self._units)
        else:
            self._accept(cells, loss, objective, extent, eliminated)
            self._step_from_best(np.full(len(extent), np.nan))
        if self.result is None and len(self._losses) >= MAX_PASSES:
            self._candidate, self.share = self._best.coefficients, 0.0
            self._finish(self._best.loss, is_unique=False)

    def _accept(
        self,
        cells: Sequence[Cell],
        loss: float,
        objective: float,
        extent: np.ndarray,
        eliminated: EliminatedBlock,
    ) -> None:
        gradient, information = self._totals(cells)
        if self._pull is None:
            self._pull, self._pull_units = self._ridge(information), self._units
        ratio = self._pull_units / self._units
        penalty_grad = (
            self._pull @ ((self._candidate - self._anchor) * self._pull_units) * ratio
        )
        curvature = information + self._pull * ratio * ratio[:, None]

        names = [*self.model.terms(), GRADIENT]
        schur_terms = np.array(
            [[eliminated.products.get((a, b), 0.0) for b in names] for a in names]
        )
        self.improved = True
        self._best = _ObjectiveState(
            self._candidate,
            objective,
            loss,
            slope=gradient - penalty_grad - schur_terms[:-1, -1],
            curvature=curvature - schur_terms[:-1, :-1],
            scale=np.sqrt(np.diag(curvature)),
            extent=extent,
            eliminated=eliminated,
        )

    def _step_from_best(self, targets: np.ndarray) -> None:
        """Propose a Newton step, fixing each term with a non-NaN target at that value."""
        best, is_free = self._best, np.isnan(targets)
        scaled_step = np.where(is_free, 0, targets - best.coefficients) * self._units
        inverse, rank = _pseudo_invert(best.curvature, best.scale * is_free)
        scaled_step += inverse @ (best.slope - best.curvature @ scaled_step)
        gain = best.slope @ scaled_step + best.eliminated.products.get(
            (GRADIENT, GRADIENT), 0.0
        )
        step = self._step = scaled_step / self._units
        self._candidate, self.share = best.coefficients + step, 1.0
        self._is_holding = not is_free.all()

        max_margin_change = np.abs(step) @ best.extent + best.eliminated.longest_step
        # The quadratic approximation only holds for short steps and ignores saturated rows.
        is_small_gain = (
            gain < self._precision.mean_loss * self._n_rows and max_margin_change < 0.5
        )
        is_shrinking = (
            step * np.sign(best.coefficients) < -np.abs(best.coefficients) / 10
        )
        may_desaturate = is_shrinking & (np.abs(step) * self._whole_extent > 1)
        if (
            max_margin_change < self._precision.margin or is_small_gain
        ) and not may_desaturate.any():
            penalty_change = self._penalty(self._candidate) - self._penalty(
                best.coefficients
            )
            is_determined = rank == is_free.sum() and best.eliminated.is_determined
            self._finish(best.loss - gain / 2 - penalty_change, is_determined)
        elif best.objective < _SUMMATION_TOLERANCE:
            self._candidate, self.share = best.coefficients, 0.0
            self._finish(best.loss, is_unique=False)
        elif not may_desaturate.any():
            self._candidate = best.coefficients + self._stretch(gain) * step

    def _stretch(self, gain: float) -> np.ndarray | float:
        """Return a step multiplier for the two cases where a Newton step is known to undershoot."""
        step = np.abs(self._step)
        change = np.abs(self._step - self._last_step)
        self._last_step = self._step
        if not self._best.coefficients.any():
            # From zero, the step is a least-squares fit. Dividing by the fraction of variance
            # unexplained gives the linear discriminant, which is much closer to the optimum.
            self.share = 1 / max(1 - gain / self._n_rows, 0.5)
            return self.share
        # A repeated step means some margins are approaching saturation by only 1 per pass.
        is_repeated = change @ self._best.extent < step @ self._best.extent / 10
        return np.where(is_repeated & (change < step / 2), self._leap, 1)

    def _retreat(self, worst_margin: float) -> None:
        """Backtrack after an overshoot. ``worst_margin`` is the minimum label-signed margin."""
        start = self._best.coefficients
        delta = self._candidate - self._best.coefficients
        # Saturated outliers prevent a slope from changing sign. Clamp it where they are no longer
        # saturated, or where it becomes negligible for all other rows, whichever comes first.
        has_outliers = self._whole_extent / 100 > self._best.extent
        flips_sign = has_outliers & (np.sign(self._candidate) * np.sign(start) < 0)
        if flips_sign.any() and not self._is_holding:
            targets = np.full(len(start), np.nan)
            negligible_bound = _NEGLIGIBLE_THRESHOLD / self._best.extent[flips_sign]
            unsaturated_bound = SATURATION / 2 / self._whole_extent[flips_sign]
            magnitude = np.minimum(
                np.maximum(negligible_bound, unsaturated_bound),
                np.abs(start[flips_sign]),
            )
            targets[flips_sign] = np.sign(start[flips_sign]) * magnitude
            if (unsaturated_bound > negligible_bound).any():
                self._leap = max(self._leap / 4, 2)
            self._step_from_best(targets)
        elif (
            np.abs(delta) @ self._best.extent
            > 2 * np.abs(self._step) @ self._best.extent
        ):
            self._candidate, self._leap = start + self._step, max(self._leap / 2, 2)
        else:
            factor = min(1 / 2, SATURATION / 2 / min(max(-worst_margin, 1), 1e300))
            self._candidate, self.share = start + factor * delta, factor * self.share

    def _finish(self, loss: float, is_unique: bool) -> None:
        with np.errstate(over="ignore"):
            information = self._best.curvature * self._units * self._units[:, None]
        self.result = Fit(
            model=self.model,
            n_rows=self._n_rows,
            log_loss=float(loss / self._n_rows),
            is_unique=bool(is_unique),
            information=information,
            errors=tuple((np.sqrt(np.diag(self.covariance())) / self._units).tolist()),
            loss_by_pass=tuple(self._losses),
        )

    def _coefficients(self, model: LogisticModel) -> np.ndarray:
        """Reparameterize ``model`` against this solver's baselines, preserving its margins."""
        intercept, contrasts = model.intercept, []
        for column, (*non_baseline, baseline) in self._categories.items():
            effects = model.effects[column]
            intercept += effects[baseline]
            contrasts += [
                effects[category] - effects[baseline] for category in non_baseline
            ]
        return np.array(
            [intercept, *contrasts, *map(model.slopes.get, self._design.numeric)]
        )

    def _extent(self, cells: Sequence[Cell]) -> np.ndarray:
        """Return the maximum absolute value of each term over the unsaturated rows."""
        extent = np.max([cell["extent"] for cell in cells], axis=0)
        return np.concatenate([np.ones(self._n_indicators), extent[self._positions]])

    def _penalty(self, coefficients: np.ndarray) -> float:
        if self._pull is None:
            return 0.0
        offset = (coefficients - self._anchor) * self._pull_units
        return offset @ self._pull @ offset / 2

    def _totals(self, cells: Sequence[Cell]) -> tuple[np.ndarray, np.ndarray]:
        """Assemble the full gradient and information matrix from the per-cell aggregates."""
        levels = [
            (name, value)
            for name, values in self._categories.items()
            for value in values[:-1]
        ]
        indicators = np.array(
            [[1.0, *(cell[name] == value for name, value in levels)] for cell in cells]
        )
        gradients = np.array([cell["gradient"] for cell in cells])
        width = gradients.shape[1]
        row, column = np.triu_indices(width)
        blocks = np.zeros((len(cells), width, width))
        blocks[:, row, column] = blocks[:, column, row] = [
            cell["information"] for cell in cells
        ]

        numeric_idx = self._positions
        cross_block = indicators.T @ blocks[:, 0, numeric_idx]
        information = np.block(
            [
                [indicators.T @ (indicators * blocks[:, 0, :1]), cross_block],
                [cross_block.T, blocks[:, numeric_idx][:, :, numeric_idx].sum(axis=0)],
            ]
        )
        gradient = np.concatenate(
            [indicators.T @ gradients[:, 0], gradients[:, numeric_idx].sum(axis=0)]
        )
        return gradient, information

    def _ridge(self, information_at_zero: np.ndarray) -> np.ndarray:
        """Return the Hessian of the ridge penalty, weighting each term by its sample variance."""
        # At zero every row has variance 1/4, so the information matrix gives the raw moments.
        moments, n = 4 * information_at_zero, self._n_rows
        variances = np.maximum(np.diag(moments) - moments[0] ** 2 / n, 0) / max(
            n - 1, 1
        )
        variances[0] = 0
        return np.diag(n * self._design.penalty * variances)


def _sort_categories_by_frequency(cells: Sequence[Cell], column: str) -> list[str]:
    """Return the column's values by descending frequency, breaking ties in code-point order."""
    counts = Counter()
    for cell in cells:
        counts[cell[column]] += cell["n_rows"]
    if None in counts:
        raise ValueError(f"{column} must not be null in training rows")
    return sorted(counts, key=lambda value: (-counts[value], value))


def _pseudo_invert(curvature: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the pseudoinverse and rank of ``curvature``, excluding terms whose scale is 0."""
    weights = np.divide(1, scale, out=np.zeros(len(scale)), where=scale > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(curvature * weights * weights[:, None])
    above_cutoff = eigenvalues > _RANK_CUTOFF
    factor = (
        weights[:, None]
        * eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
    )
    return factor @ factor.T, above_cutoff.sum()
