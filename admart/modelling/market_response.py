"""Executor-side computations for the media mix model, vectorised over a batch of markets.

    conversions(market, day) = level(market) * demand(day)
        + the sum over channels of max effect * adstock / (adstock + half saturation)

A channel's adstock is its spend in the market, carried over from day to day with geometric decay.
Max effect and half saturation scale with a fitted power of market size. Each market's level is
solved locally in closed form, so fitting tasks only return statistics for the shared parameters.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKETS_PER_BATCH = 32
# Spend before the first day is unknown, so adstock starts at the mean of this many initial days.
OPENING_DAYS = 7
# The initial adstock is an estimate. These are the error it adds, as a multiple of the noise, and
# the fraction of that error retained each day.
OPENING_DOUBT, DOUBT_KEPT = 5.0, 0.75


@dataclass(frozen=True)
class ParameterLayout:
    """Layout of the flat parameter vector, determined by the days and the number of channels."""

    days: np.ndarray
    channel_count: int
    usual_conversions: float

    def split(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return log demand, log max effect, log half saturation, logit carry-over, exponents."""
        return np.split(parameters, len(self.days) + self.channel_count * np.arange(4))


class MarketResponseModel:
    """The model evaluated at the given parameters. Array axes are (market, day, channel)."""

    def __init__(
        self,
        layout: ParameterLayout,
        parameters: np.ndarray,
        batch: pa.RecordBatch,
        trial: bool,
    ):
        """Evaluate the model on a batch, masking held-out observations if `trial` is true."""
        shape = (len(batch), len(layout.days))
        spend = np.zeros((*shape, layout.channel_count))
        market_idx, day_idx, fields = _flatten_market_records(layout, batch["spend"])
        spend[market_idx, day_idx, fields["channel"]] = fields["spend"].clip(min=0)
        self.counted, self.held_out, self.seen = (
            np.zeros(shape, dtype) for dtype in (float, bool, bool)
        )
        market_idx, day_idx, fields = _flatten_market_records(layout, batch["counts"])
        self.counted[market_idx, day_idx] = fields["conversions"]
        self.held_out[market_idx, day_idx] = fields["held_out"]
        self.seen[market_idx, day_idx] = ~(fields["held_out"] & trial)

        observed_days = self.seen.sum(axis=1).clip(min=1)
        market_size = ((self.counted * self.seen).sum(axis=1) / observed_days).clip(
            min=1
        )
        # Noise scales with market size, so normalise residuals by mean daily conversions.
        warmup_error = OPENING_DOUBT * DOUBT_KEPT ** (layout.days - layout.days[0])
        self._weights = self.seen / market_size[:, None] / np.hypot(1, warmup_error)
        self._log_size = np.log(market_size / layout.usual_conversions)[:, None, None]

        log_demand, log_max_effect, log_half_sat, logit_carry, size_exponents = (
            layout.split(parameters)
        )
        adstock, self._stock_slope = _compute_adstock(
            layout.days, spend, carry_over(logit_carry)
        )
        max_effect = np.exp(log_max_effect + size_exponents[0] * self._log_size)
        denominator = adstock + np.exp(
            log_half_sat + size_exponents[1] * self._log_size
        )
        self.added = max_effect * adstock / denominator
        self._per_stock = max_effect * (denominator - adstock) / denominator**2
        self._marginal = self._per_stock * adstock

        self._demand = np.exp(log_demand) * self._weights
        organic = (self.counted - self.added.sum(axis=2)) * self._weights
        level = (self._demand * organic).sum(axis=1) / (self._demand**2).sum(
            axis=1
        ).clip(min=1e-30)
        self.baseline = np.outer(level.clip(min=0), np.exp(log_demand))

    def sums(self) -> dict[str, np.ndarray]:
        """Return this batch's partial sums for the Gauss-Newton equations and reported totals."""
        shape_grads = [self.added, -self._marginal, self._per_stock * self._stock_slope]
        exponent_grads = [
            (grad * self._log_size).sum(axis=2, keepdims=True)
            for grad in shape_grads[:2]
        ]
        jacobian = (
            np.concatenate(shape_grads + exponent_grads, axis=2)
            * self._weights[..., None]
        )
        demand_grad = self.baseline * self._weights
        residuals = (
            self.counted - self.baseline - self.added.sum(axis=2)
        ) * self._weights

        flat_jacobian = jacobian.reshape(-1, jacobian.shape[2])
        cross_terms = np.einsum("md,mdp->dp", demand_grad, jacobian)
        hessian = np.block(
            [
                [np.diag((demand_grad**2).sum(axis=0)), cross_terms],
                [cross_terms.T, flat_jacobian.T @ flat_jacobian],
            ]
        )
        # Project out what each market's level can explain: it does not inform shared parameters.
        unit_demand = self._demand / np.linalg.norm(
            self._demand, axis=1, keepdims=True
        ).clip(min=1e-30)
        projection = np.hstack(
            [unit_demand * demand_grad, np.einsum("md,mdp->mp", unit_demand, jacobian)]
        )
        return {
            "curvature": hessian - projection.T @ projection,
            "gradient": np.append(
                (demand_grad * residuals).sum(axis=0), residuals.ravel() @ flat_jacobian
            ),
            "errors": np.array(
                [
                    self.seen.sum(),
                    (residuals**2).sum(),
                    (residuals[:, 1:] * residuals[:, :-1]).sum(),
                ]
            ),
            "by_shape": np.array([grad.sum(axis=(0, 1)) for grad in shape_grads]),
            "baseline": self.baseline.sum(),
        }


def carry_over(logit: np.ndarray) -> np.ndarray:
    """Convert a logit to a carry-over rate, the fraction of adstock retained after one day."""
    return (1 + np.tanh(logit / 2)) / 2


def summed(
    layout: ParameterLayout,
    parameters: np.ndarray,
    trial: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum `MarketResponseModel.sums` over a partition, yielding (name, row, values) matrix rows."""
    totals: dict[str, np.ndarray] = {}
    for batch in _split_batches(batches):
        for name, partial_sum in (
            MarketResponseModel(layout, parameters, batch, trial).sums().items()
        ):
            totals[name] = totals.get(name, 0) + np.atleast_2d(partial_sum)
    for name, matrix in totals.items():
        row_idx = np.arange(len(matrix))
        yield pa.record_batch(
            {"name": [name] * len(row_idx), "row": row_idx, "values": list(matrix)}
        )


def predicted(
    layout: ParameterLayout, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `modelled` conversions for each held-out `market_id` and `day`."""
    for batch in _split_batches(batches):
        model = MarketResponseModel(layout, parameters, batch, trial=True)
        market_idx, day_idx = np.nonzero(model.held_out)
        predictions = (model.baseline + model.added.sum(axis=2))[market_idx, day_idx]
        market_ids = batch["market_id"].take(market_idx)
        yield pa.record_batch(
            {
                "market_id": market_ids,
                "day": layout.days[day_idx],
                "modelled": predictions,
            }
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MARKETS_PER_BATCH):
            yield batch.slice(start, MARKETS_PER_BATCH)


def _flatten_market_records(
    layout: ParameterLayout, market_records: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Flatten per-market record lists into market indices, day indices and field arrays."""
    records = market_records.flatten()
    fields = {
        field.name: np.asarray(records.field(field.name)) for field in records.type
    }
    market_idx = np.repeat(
        np.arange(len(market_records)), market_records.value_lengths().fill_null(0)
    )
    return market_idx, np.searchsorted(layout.days, fields["day"]), fields


def _compute_adstock(
    days: np.ndarray, spend: np.ndarray, carry_rate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return daily adstock and its derivative with respect to the logit of the carry-over rate."""
    adstocks = np.empty_like(spend)
    grads = np.empty_like(spend)
    adstock = spend[:, :OPENING_DAYS].mean(axis=1)
    grad = 0.0
    for day_idx, elapsed in enumerate(np.diff(days, prepend=days[0] - 1)):
        decay = carry_rate**elapsed
        grad = grad * decay + (1 - carry_rate) * (
            elapsed * decay * adstock - carry_rate * spend[:, day_idx]
        )
        adstock = adstock * decay + (1 - carry_rate) * spend[:, day_idx]
        adstocks[:, day_idx], grads[:, day_idx] = adstock, grad
    return adstocks, grads
