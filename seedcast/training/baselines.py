"""Linear baselines whose results do not depend on how rows are partitioned into blocks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from seedcast.errors import LimitError
from seedcast.functions.tensors import CHANNELS, one_hot_encode
from seedcast.models.linear import LinearModel, quantize_weights, min_image_size
from seedcast.training.blocks import Block, Blocks, Task, check_model_size
from seedcast.training.optimizer import WEIGHT_DECAY, Adam, losses_and_slopes

# One-hot encode rows in small chunks so they stay in the CPU cache between a step's two matrix multiplications.
CODES_PER_PRODUCT = 1 << 17
MIN_ROWS_PER_PRODUCT = 32

# Approximate number of values in the ridge solver's preconditioner, per task being solved.
SKETCH_VALUES = 1 << 23
RIDGE_TOLERANCE = 0.00001
MAX_RIDGE_PASSES = 2000
CENTRING_CHUNK_SIZE = 1 << 21


def _output_slices(tasks: Sequence[Task]) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(np.cumsum([0, *(task.n_outputs for task in tasks)]))
    ]


def _losses_and_gradient(
    tasks: Sequence[Task], weights: np.ndarray, block: Block
) -> list:
    """Compute a block's losses and gradient. A marker has three possible codes, so two indicators replace its three channels."""
    n_markers = block.codes.shape[1]
    n_outputs = weights.shape[1]
    output_slices = _output_slices(tasks)
    effects = np.tensordot(
        CHANNELS, weights[:-1].reshape(len(CHANNELS), n_markers, n_outputs), 1
    )
    contrasts = (effects[:-1] - effects[-1]).reshape(-1, n_outputs)
    intercepts = weights[-1] + effects[-1].sum(axis=0)
    task_indices = [task.number for task in tasks]
    train_counts = [task.n_train for task in tasks]
    labels = np.nan_to_num(block.labels[:, task_indices]).T
    sample_weights = (block.is_train[:, task_indices] / train_counts).T
    losses = np.zeros(len(tasks))
    indicator_grad = np.zeros(contrasts.T.shape)
    bias_grad = np.zeros(n_outputs)
    chunk_size = max(CODES_PER_PRODUCT // max(n_markers, 1), MIN_ROWS_PER_PRODUCT)
    for rows in (
        slice(start, start + chunk_size)
        for start in range(0, len(block.codes), chunk_size)
    ):
        inputs = one_hot_encode(block.codes[rows])
        outputs = contrasts.T @ inputs.T + intercepts[:, None]
        output_grad = np.empty_like(outputs)
        for i, (task, task_slice) in enumerate(zip(tasks, output_slices)):
            row_losses, row_grads = losses_and_slopes(
                outputs[task_slice].T, labels[i, rows], task.n_levels
            )
            losses[task.number] += row_losses @ sample_weights[i, rows]
            output_grad[task_slice] = row_grads.T * sample_weights[i, rows]
        indicator_grad += output_grad @ inputs
        bias_grad += output_grad.sum(axis=1)
    code_grad = indicator_grad.T.reshape(len(CHANNELS) - 1, n_markers, n_outputs)
    channel_grad = np.tensordot(
        CHANNELS.T, [*code_grad, bias_grad - code_grad.sum(axis=0)], 1
    )
    return [losses, np.vstack([channel_grad.reshape(-1, n_outputs), bias_grad])]


def fit_linear_adam(
    data: Blocks, epochs: int, weight_decay: float = WEIGHT_DECAY
) -> tuple[dict[str, LinearModel], list[tuple]]:
    """Fit linear models on the marker channels with one full-batch Adam step per epoch, starting from zero weights.

    Returns the final models and rows of (task, epoch, n_rows, loss after the step). Each pass computes both the
    current step's loss and the next step's gradient.
    """
    if not data.tasks:
        return {}, []
    shape = (
        len(CHANNELS) * data.n_markers + 1,
        sum(task.n_outputs for task in data.tasks),
    )
    check_model_size(shape[0] * shape[1])
    adam, loss_history = Adam(np.zeros(shape)), []
    _, gradient = data.total(
        partial(_losses_and_gradient, data.tasks, adam.weights), adam.weights.size
    )
    for epoch in range(1, epochs + 1):
        adam.step(gradient, weight_decay)
        losses, gradient = data.total(
            partial(_losses_and_gradient, data.tasks, adam.weights), adam.weights.size
        )
        loss_history += [
            (task.name, epoch, task.n_train, loss)
            for task, loss in zip(data.tasks, losses)
        ]
    marker_weights = adam.weights[:-1].reshape(len(CHANNELS), data.n_markers, shape[1])
    cell_indices = np.arange(data.n_markers)
    image_size = min_image_size(data.n_markers)
    models = {
        task.name: LinearModel(
            adam.weights[-1, task_slice],
            cell_indices,
            marker_weights[:, :, task_slice],
            image_size,
        )
        for task, task_slice in zip(data.tasks, _output_slices(data.tasks))
    }
    return models, loss_history


@dataclass(frozen=True)
class RidgeFit:
    """Ridge coefficients for one task, one column per weight decay. A prediction is the intercept plus effects times codes."""

    effects: np.ndarray
    intercepts: np.ndarray

    def model(self, columns: Sequence[int] | slice = slice(None)) -> LinearModel:
        """Build a linear model with one output per selected column."""
        code_effects = np.multiply.outer([1, 2, 3], self.effects[:, columns])
        return LinearModel.from_code_effects(code_effects, self.intercepts[columns])


def _ridge_sums(task: Task, block: Block) -> list:
    codes, labels = block.rows(task)
    return [
        codes.sum(axis=0, dtype=float),
        labels.sum(),
        np.einsum("r,rm->m", labels, codes),
        labels @ labels,
    ]


def _covariance_product(
    task: Task, directions: np.ndarray, means: np.ndarray, block: Block
) -> np.ndarray:
    codes = block.rows(task)[0]
    product = np.zeros(directions.shape)
    for chunk in np.array_split(codes, codes.size // CENTRING_CHUNK_SIZE + 1):
        centred = chunk - means
        product += centred.T @ (centred @ directions)
    return product / task.n_train


class _NystromPreconditioner:
    """Invert a covariance matrix along its leading eigenvectors, estimated from `sketch`, its product with random `probes`.

    This is the Nyström preconditioner of Frangella, Tropp and Udell (2023). It is exact when the probes outnumber the
    markers or the rows, and degrades gradually otherwise.
    """

    def __init__(self, probes: np.ndarray, sketch: np.ndarray):
        eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
        nonzero_mask = eigenvalues > 1e-12 * eigenvalues.max(initial=1)
        factor = sketch @ (
            eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
        )
        self.spectrum, rotation = np.linalg.eigh(factor.T @ factor)
        self.basis = factor @ (rotation / np.sqrt(self.spectrum))
        self.rest = (
            self.spectrum[0] if len(nonzero_mask) and nonzero_mask.all() else 0.0
        )

    def solve(self, residuals: np.ndarray, decays: np.ndarray) -> np.ndarray:
        projected = self.basis.T @ residuals
        orthogonal = residuals - self.basis @ projected
        return self.basis @ (
            projected / (self.spectrum[:, None] + decays)
        ) + orthogonal / (self.rest + decays)


def _fit_conjugate_gradient(
    data: Blocks, tasks: Sequence[Task], probes: np.ndarray, decays: np.ndarray
) -> dict[str, RidgeFit]:
    """Run conjugate gradient for all `tasks` and decays, one data pass per step, until every error bound is within tolerance."""
    sums = data.total_per_task(
        [partial(_ridge_sums, task) for task in tasks],
        [2 * data.n_markers] * len(tasks),
    )
    moments = (
        [total / task.n_train for total in task_sums]
        for task, task_sums in zip(tasks, sums)
    )
    means, label_means, cross_moments, label_mean_squares = map(np.array, zip(*moments))

    def multiply_by_covariances(matrices: Sequence[np.ndarray]) -> list[np.ndarray]:
        block_fns = [
            partial(_covariance_product, *args) for args in zip(tasks, matrices, means)
        ]
        return data.total_per_task(block_fns, [matrix.size for matrix in matrices])

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=1, keepdims=True)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
        )

    preconditioners = [
        _NystromPreconditioner(probes, sketch)
        for sketch in multiply_by_covariances([probes] * len(tasks))
    ]
    rhs = np.repeat(
        (cross_moments - means * label_means[:, None])[:, :, None], len(decays), axis=2
    )
    effects, directions, residuals = np.zeros_like(rhs), np.zeros_like(rhs), rhs
    rho = dot(directions, directions)
    for _ in range(MAX_RIDGE_PASSES):
        preconditioned = np.array(
            [
                precond.solve(residual, decays)
                for precond, residual in zip(preconditioners, residuals)
            ]
        )
        rho, prev_rho = dot(residuals, preconditioned), rho
        directions = preconditioned + safe_divide(rho, prev_rho) * directions
        hessian_products = (
            np.array(multiply_by_covariances(directions)) + decays * directions
        )
        step_size = safe_divide(rho, dot(directions, hessian_products))
        effects, residuals = (
            effects + step_size * directions,
            residuals - step_size * hessian_products,
        )
        objectives = (
            (label_mean_squares - label_means**2)[:, None, None]
            - dot(effects, rhs + residuals)
        ) / 2
        if (
            dot(residuals, residuals) / (2 * decays)
            <= RIDGE_TOLERANCE * (objectives + RIDGE_TOLERANCE)
        ).all():
            return {
                task.name: RidgeFit(
                    task_effects,
                    quantize_weights(label_mean - (mean + 1) @ task_effects),
                )
                for task, task_effects, mean, label_mean in zip(
                    tasks, quantize_weights(effects), means, label_means
                )
            }
    raise LimitError(
        f"the ridge fit has not converged in {MAX_RIDGE_PASSES:,} passes; try a larger weight decay"
    )


def fit_ridge(data: Blocks, weight_decays: Sequence[float]) -> dict[str, RidgeFit]:
    """Fit ridge regression for each weight decay, minimising (MSE + decay * sum of squared effects) / 2."""
    if min(weight_decays) <= 0:
        raise ValueError("weight decays must be positive")
    n_probes = min(data.n_markers, SKETCH_VALUES // (data.n_markers + 1) + 1)
    probes = np.linalg.qr(
        np.random.default_rng(0).standard_normal((data.n_markers, n_probes))
    ).Q
    fits = {}
    tasks_per_batch = SKETCH_VALUES // (probes.size + 1) + 1
    for start in range(0, len(data.tasks), tasks_per_batch):
        fits |= _fit_conjugate_gradient(
            data,
            data.tasks[start : start + tasks_per_batch],
            probes,
            np.array(weight_decays),
        )
    return fits


def _squared_errors(task: Task, fit: RidgeFit, block: Block) -> np.ndarray:
    codes, labels = block.rows(task)
    return np.square(
        (codes + 1.0) @ fit.effects + fit.intercepts - labels[:, None]
    ).sum(axis=0)


def ridge_objectives(
    data: Blocks, fits: dict[str, RidgeFit], weight_decays: Sequence[float]
) -> dict[str, np.ndarray]:
    """Evaluate each fit's ridge objective on the training rows."""
    block_fns = [partial(_squared_errors, task, fits[task.name]) for task in data.tasks]
    squared_errors = data.total_per_task(
        block_fns, [fit.effects.size for fit in fits.values()]
    )
    return {
        task.name: (
            sse / task.n_train
            + weight_decays * np.square(fits[task.name].effects).sum(axis=0)
        )
        / 2
        for task, sse in zip(data.tasks, squared_errors)
    }
