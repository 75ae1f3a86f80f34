"""Inference for externally trained ONNX models of any architecture. Requires onnxruntime on the executors."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.functions.tensors import IMAGE_SIZE
from seedcast.models.base import Model, check_total_size, to_images
from seedcast.storage import files

FILE_SUFFIX = "_best.onnx"
INPUT, OUTPUT = "input", "output"
GPU = "CUDAExecutionProvider"
CPU = "CPUExecutionProvider"
VALIDATION_BATCH_SIZES = (1, 2, 3)
_LOG_SEVERITY_FATAL = 4


def _open(graph: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    task_context = TaskContext.get()
    options.intra_op_num_threads, options.log_severity_level = (
        task_context.cpus() if task_context else 1
    ), _LOG_SEVERITY_FATAL
    providers = [
        name for name in (GPU, CPU) if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(graph, options, providers=providers)


def _read_uncached(graph: Broadcast) -> bytes:
    """Read the broadcast from the executor's file if possible, as `graph.value` stays cached in each Python worker."""
    path = getattr(graph, "_path", None) if TaskContext.get() else None
    return graph.load_from_path(path) if path else graph.value


def _find_graph_error(graph: bytes, side: int) -> str | None:
    """Check that the graph outputs one float32 row per image on test batches. Return an error message, or None."""
    try:
        session = _open(graph)
        results = [
            session.run([OUTPUT], {INPUT: to_images(np.zeros((n, 1), int), side)})[0]
            for n in VALIDATION_BATCH_SIZES
        ]
    except ImportError:
        raise
    except Exception as exc:
        # onnxruntime exceptions have no more specific common base class.
        return str(exc).strip()
    n_outputs = np.size(results[0])
    if not n_outputs or [np.shape(result) for result in results] != [
        (n, n_outputs) for n in VALIDATION_BATCH_SIZES
    ]:
        return "the output is not one row per image"
    return (
        None if results[0].dtype == np.float32 else "the output is not of 32-bit floats"
    )


@dataclass
class OnnxModel(Model):
    """An ONNX model that takes a float tensor of shape (batch, 3, side, side).

    The inference session uses a GPU if available and is cached until `release` is called.
    """

    graph: Broadcast
    side: int = IMAGE_SIZE

    @cached_property
    def _session(self):
        return _open(_read_uncached(self.graph))

    def release(self) -> None:
        vars(self).pop("_session", None)

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Run inference. On CPU, score one image at a time for cache locality and batch-independent rounding."""
        batches = [codes] if GPU in self._session.get_providers() else codes[:, None]
        return np.vstack(
            [
                self._session.run([OUTPUT], {INPUT: to_images(batch, self.side)})[0]
                for batch in batches
            ]
        )


def _read_graphs(
    spark: SparkSession, source: str | DataFrame, traits: Sequence[str] | None
) -> Iterable[Sequence]:
    if isinstance(source, DataFrame):
        selected_df = (
            source if traits is None else source.filter(F.col("trait").isin(*traits))
        )
        check_total_size(
            selected_df.select(F.sum(F.octet_length("model_bytes") + 64)).first()[0]
            or 0
        )
        return sorted(selected_df.select("trait", "model_bytes").collect())
    paths = {
        name.removesuffix(FILE_SUFFIX): f"{source}/{name}"
        for name in files.names(spark, source)
    }
    paths = {
        trait: path
        for trait, path in paths.items()
        if path.endswith(FILE_SUFFIX) and trait in (traits or paths)
    }
    check_total_size(sum(files.size(spark, path) for path in paths.values()))
    return ((trait, files.read_bytes(spark, path)) for trait, path in paths.items())


def load_onnx_models(
    spark: SparkSession,
    source: str | DataFrame,
    traits: Sequence[str] | None = None,
    side: int = IMAGE_SIZE,
) -> tuple[dict[str, OnnxModel], dict[str, str]]:
    """Load models, optionally filtered by `traits`. Return the valid models and an error for each invalid one.

    `source` is a directory of `<trait>_best.onnx` files, or a DataFrame with `trait` and `model_bytes` columns.
    """
    models, errors = {}, {}
    for trait, graph in _read_graphs(spark, source, traits):
        if error := _find_graph_error(bytes(graph), side):
            errors[trait] = f"not_runnable: {error}"
        else:
            models[trait] = OnnxModel(spark.sparkContext.broadcast(bytes(graph)), side)
    return models, errors
