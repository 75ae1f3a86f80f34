"""Batch inference with one model per trait, and decoding of the model outputs.

Samples are sent to Python workers as one byte per marker, never as tensors, and are scored for all traits in one pass.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import to_list_array, strings_to_matrix
from seedcast.functions.losses import argmax
from seedcast.functions.numbers import is_finite, unscale
from seedcast.functions.tensors import IMAGE_SIZE, code_indexes
from seedcast.models.base import Model, check_total_size
from seedcast.operators.bounded import local_frame
from seedcast.operators.dictionary import TraitDictionary

SCORING_BATCH = 64


def model_outputs(
    models: Sequence[Model],
    batch_size: int = SCORING_BATCH,
    model_mask: Column | None = None,
) -> Column:
    """Return an array column with each model's raw outputs for the `codes` column.

    `model_mask` is an array with one flag per model; a model that is disabled for a row is skipped and has no outputs.
    Models run sequentially on each Arrow batch, so only one is loaded at a time.
    """
    if not models:
        return F.expr("CAST(array() AS array<array<double>>)")
    check_total_size(sum(model.n_bytes for model in models))

    @F.arrow_udf("array<array<double>>")
    def run_models(codes: pa.Array, *flags: pa.Array) -> pa.Array:
        shape = (len(codes), len(models))
        mask = (
            flags[0].flatten().to_numpy(False).reshape(shape)
            if flags
            else np.ones(shape, bool)
        )
        lengths = pc.binary_length(codes).to_numpy()
        output_sizes = np.zeros(shape, np.int64)
        chunks = []
        length_groups = [
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ]
        matrices = [
            code_indexes(strings_to_matrix(codes.take(row_indices)))
            for row_indices in length_groups
        ]
        for model_idx, model in enumerate(models):
            for row_indices, matrix in zip(length_groups, matrices):
                selected_indices = np.flatnonzero(mask[row_indices, model_idx])
                for start in range(0, len(selected_indices), batch_size):
                    batch_indices = selected_indices[start : start + batch_size]
                    outputs = model.outputs(matrix[batch_indices])
                    output_sizes[row_indices[batch_indices], model_idx] = outputs.shape[
                        1
                    ]
                    chunks.append((row_indices[batch_indices], model_idx, outputs))
            model.release()
        offsets = output_sizes.cumsum().reshape(shape) - output_sizes
        values = np.empty(output_sizes.sum())
        for row_indices, model_idx, outputs in chunks:
            values[
                offsets[row_indices, model_idx, None] + np.arange(outputs.shape[1])
            ] = outputs
        return to_list_array(
            to_list_array(values, output_sizes.ravel()),
            np.full(len(codes), len(models)),
        )

    return (
        run_models("codes") if model_mask is None else run_models("codes", model_mask)
    )


def _with_model_outputs(
    samples_df: DataFrame,
    models: Mapping[str, Model],
    batch_size: int,
    model_mask: Column | None = None,
) -> DataFrame:
    outputs = F.posexplode(
        model_outputs(list(models.values()), batch_size, model_mask)
    ).alias("model_no", "outputs")
    return samples_df.select("*", outputs).drop("codes")


def raw_outputs(
    samples_df: DataFrame, models: Mapping[str, Model], batch_size: int = SCORING_BATCH
) -> DataFrame:
    """Return one row per sample and model output, replacing `codes` with trait, output_idx and raw_output."""
    metadata_rows = [
        (model_idx, trait, model.output_ids)
        for model_idx, (trait, model) in enumerate(models.items())
    ]
    metadata_df = local_frame(
        samples_df.sparkSession,
        metadata_rows,
        "model_no int, trait string, output_ids array<int>",
    )
    scored_df = _with_model_outputs(samples_df, models, batch_size).join(
        F.broadcast(metadata_df), "model_no"
    )
    return scored_df.selectExpr(
        "*", "posexplode(outputs) AS (place, raw_output)"
    ).selectExpr(
        "* EXCEPT (model_no, outputs, output_ids, place)",
        "coalesce(get(output_ids, place), place) AS output_idx",
    )


def _decode_level(outputs: Column, level_names: Column) -> Column:
    all_finite = is_finite(F.array_min(outputs)) & is_finite(F.array_max(outputs))
    return F.when(all_finite, F.get(level_names, argmax(outputs)))


@dataclass(frozen=True)
class Predictor:
    """Per-trait models and the dictionary used to decode their outputs. A trait is *scorable* if it is in both."""

    models: Mapping[str, Model]
    dictionary: TraitDictionary
    batch_size: int = SCORING_BATCH

    @property
    def scorable(self) -> dict[str, Model]:
        return {
            trait: model
            for trait, model in self.models.items()
            if trait in self.dictionary
        }

    @property
    def side(self) -> int:
        """The side length of the largest input image across all models."""
        return max((model.side for model in self.models.values()), default=IMAGE_SIZE)

    def only(self, traits: Sequence[str]) -> "Predictor":
        return replace(
            self,
            models={
                trait: self.models[trait] for trait in traits if trait in self.models
            },
        )

    def status(self, trait: str) -> str:
        if trait not in self.dictionary:
            return "unknown_trait"
        return "ok" if trait in self.models else "no_model"

    def predict(
        self, samples_df: DataFrame, traits_col: str | None = None
    ) -> DataFrame:
        """Return one row per sample and scorable trait, replacing `codes` with the predicted `level_name` or `amount`.

        If `traits_col` is given, each sample is scored only for the traits listed in that array column.
        """
        models = self.scorable
        model_mask = (
            F.array(*[F.array_contains(traits_col, trait) for trait in models])
            if traits_col
            else None
        )
        decoders = [
            (model_idx, trait, *self._decoder(trait))
            for model_idx, trait in enumerate(models)
        ]
        schema = "model_no int, trait string, level_names array<string>, amount_at int, low double, high double"
        scored_df = _with_model_outputs(
            samples_df, models, self.batch_size, model_mask
        ).filter("size(outputs) > 0")
        return scored_df.join(
            F.broadcast(local_frame(samples_df.sparkSession, decoders, schema)),
            "model_no",
        ).select(
            *[name for name in samples_df.columns if name not in ("codes", traits_col)],
            "trait",
            _decode_level(F.col("outputs"), F.col("level_names")).alias("level_name"),
            unscale(
                F.expr("get(outputs, amount_at)"), F.col("low"), F.col("high")
            ).alias("amount"),
        )

    def predict_wide(
        self,
        samples_df: DataFrame,
        traits: Sequence[str],
        numeric_traits: Collection[str] | None = None,
    ) -> DataFrame:
        """Replace `codes` with one prediction column per trait, in the order given. Unscorable traits are null.

        Columns for `numeric_traits`, by default the range traits, contain amounts. All others contain level names.
        """
        models, columns = self.only(traits).scorable, []
        numeric_traits = (
            self.dictionary.ranges.keys() - self.dictionary.levels.keys()
            if numeric_traits is None
            else numeric_traits
        )
        for trait in dict.fromkeys(traits):
            outputs = F.get(
                "all_outputs", list(models).index(trait) if trait in models else -1
            )
            level_names, amount_idx, min_value, max_value = map(
                F.lit, self._decoder(trait) if trait in models else [None] * 4
            )
            amount = unscale(
                F.get(outputs, amount_idx),
                min_value.cast("double"),
                max_value.cast("double"),
            )
            columns.append(
                (
                    amount
                    if trait in numeric_traits
                    else _decode_level(outputs, level_names.cast("array<string>"))
                ).alias(trait)
            )
        scored_df = samples_df.withColumn(
            "all_outputs", model_outputs(list(models.values()), self.batch_size)
        )
        return scored_df.select(*samples_df.drop("codes").columns, *columns)

    def _decoder(self, trait: str) -> tuple:
        """Return each output column's level name or, for a range trait, the column index of output 0 and the range."""
        output_ids = self.models[trait].output_ids
        if trait in self.dictionary.levels:
            level_names = dict(enumerate(self.dictionary.levels[trait]))
            return (
                [level_names.get(index) for index in output_ids or level_names],
                None,
                None,
                None,
            )
        column_by_output = {
            output_idx: column_idx
            for column_idx, output_idx in enumerate(output_ids or [0])
        }
        return None, column_by_output.get(0), *self.dictionary.ranges[trait]
