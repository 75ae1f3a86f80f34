"""Jobs that predict traits with pretrained models, and that evaluate and explain those models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.models.onnx import load_onnx_models
from seedcast.operators import genotypes, markers, metrics, requests, traits
from seedcast.operators.bounded import local_frame
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.joins import Lookup
from seedcast.operators.ordering import top_per_group
from seedcast.operators.panel import Panel
from seedcast.operators.scoring import SCORING_BATCH, Predictor, raw_outputs
from seedcast.operators.stores import PredictionStore, split_by_month
from seedcast.operators.traits import QUALITY, QUANTITY, TraitRoles
from seedcast.operators.vcf import VcfFiles
from seedcast.plans.inputs import Inputs
from seedcast.session import get_shuffle_partitions
from seedcast.sources.text_files import source_path_tables
from seedcast.sources.vcf import as_vcf_lines
from seedcast.storage import files
from seedcast.storage.tables import AppendTable
from seedcast.storage.workspace import (
    create_next_run_folder,
    output_folder,
    stage,
    together,
    write_csv,
    write_tables,
)

ROUTINE_TRAITS = TraitRoles(
    quantity=("starch",), quality=("ripening", "petal", "aroma")
)
SELECTION_PERCENTS = (1, 5, 10)
MIN_REQUEST_BUCKETS = 16
SAMPLE_PREDICTIONS = "file_id bigint, sample_ord int, trait string, sample_id string, level_name string, amount double"


def _build_rejection_reports(
    vcf: VcfFiles, refused: Iterable[tuple[str, str]]
) -> dict[str, DataFrame]:
    return {
        "quarantine": vcf.rejected_lines(),
        "unusable_files": vcf.files()
        .table.filter("n_samples = 0")
        .select("file_id", "status"),
        "refused_traits": local_frame(
            vcf.lines.sparkSession, refused, "trait string, reason string"
        ),
        **source_path_tables(vcf.lines, "file_id"),
    }


def predict_traits(
    spark: SparkSession,
    source: str | DataFrame,
    predictor: Predictor,
    wanted: Sequence[str] | TraitRoles,
    batch_size: int = SCORING_BATCH,
    out_dir: str | None = None,
    panel: Panel | None = None,
    **reading: bool,
) -> DataFrame:
    """Predict the `wanted` traits for every sample in the VCF files or lines, returning one column per trait.

    Column types come from the dictionary, or from `wanted` if it is a `TraitRoles`, which keeps the schema stable.

    Writes the result as CSV and Parquet to a new predict run folder, along with the rejected lines and the traits
    that could not be scored. Markers are passed to the models in `panel` order if given, otherwise in file order.
    `reading` options are forwarded to `VcfFiles.index`.
    """
    trait_names, quantity_traits = (
        (wanted.traits, wanted.quantity)
        if isinstance(wanted, TraitRoles)
        else (wanted, None)
    )
    predictor = replace(predictor.only(trait_names), batch_size=batch_size)
    vcf = VcfFiles.index(as_vcf_lines(spark, source), **reading)
    rejected_traits = [
        (trait, predictor.status(trait))
        for trait in dict.fromkeys(trait_names)
        if trait not in predictor.scorable
    ]
    samples = (
        genotypes.model_inputs(vcf, predictor.side)
        if panel is None
        else genotypes.panel_inputs(vcf, panel)
    )
    run_dir = create_next_run_folder(spark, out_dir, "predict")
    result = write_tables(
        run_dir,
        predictions=predictor.predict_wide(samples, trait_names, quantity_traits),
        **_build_rejection_reports(vcf, rejected_traits),
    )
    write_csv(result, f"{run_dir}/result.csv")
    return result


def predict_traits_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wanted: Sequence[str] | TraitRoles = ROUTINE_TRAITS,
    batch_size: int = SCORING_BATCH,
) -> DataFrame:
    """Predict traits for every input sample with the linear models, and write the result as a wide CSV."""
    inputs = Inputs(spark, data_dir)
    return predict_traits(
        spark,
        inputs.table("vcf_lines"),
        inputs.predictor(),
        wanted,
        batch_size,
        out_dir,
    )


def predict_samples(
    vcf: VcfFiles,
    predictor: Predictor,
    out_dir: str | None = None,
    model_errors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one row per sample and scorable trait to a new predict run folder, with a report of skipped models."""
    spark = vcf.lines.sparkSession
    skip_reasons = {
        trait: predictor.status(trait)
        for trait in predictor.models.keys() - predictor.scorable.keys()
    }
    predictions = predictor.predict(genotypes.model_inputs(vcf, predictor.side))
    return write_tables(
        create_next_run_folder(spark, out_dir, "predict"),
        predictions=_select_prediction_columns(predictions),
        refused_traits=local_frame(
            spark,
            {**skip_reasons, **(model_errors or {})}.items(),
            "trait string, reason string",
        ),
    )


def _select_prediction_columns(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "file_id", "sample_ord", "trait", "sample_id", "level_name", "amount"
    )


def predict_network_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = SCORING_BATCH,
) -> DataFrame:
    """Score every input sample with each trait's convolutional network."""
    inputs = Inputs(spark, data_dir)
    vcf, dictionary, (networks, model_errors) = together(
        spark, inputs.vcf, inputs.dictionary, inputs.networks
    )
    return predict_samples(
        vcf, Predictor(networks, dictionary, batch_size), out_dir, model_errors
    )


def predict_with_onnx(
    spark: SparkSession,
    source: str | DataFrame,
    models: str | DataFrame,
    dictionary: TraitDictionary,
    wanted: Sequence[str] | None = None,
    batch_size: int = SCORING_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Score VCF files or lines, returning one row per sample and `wanted` trait that has a runnable ONNX model.

    `wanted` defaults to all traits. `models` is a folder or a DataFrame, as accepted by `load_onnx_models`. Also
    writes a wide CSV, the rejected lines and files, and each rejected trait's reason to a new predict run folder.
    """
    vcf, (runnable_models, model_errors) = together(
        spark,
        lambda: VcfFiles.index(as_vcf_lines(spark, source)),
        lambda: load_onnx_models(spark, models, wanted),
    )
    predictor = Predictor(runnable_models, dictionary, batch_size)
    run_dir = create_next_run_folder(spark, out_dir, "predict")
    trait_names = (
        sorted(
            {*runnable_models, *model_errors, *dictionary.levels, *dictionary.ranges}
        )
        if wanted is None
        else wanted
    )
    rejected_traits = {
        trait: model_errors.get(trait, predictor.status(trait))
        for trait in trait_names
        if trait not in predictor.scorable
    }
    predictions = _select_prediction_columns(
        predictor.predict(genotypes.model_inputs(vcf, predictor.side))
    )
    result = write_tables(
        run_dir,
        predictions=predictions,
        **_build_rejection_reports(vcf, rejected_traits.items()),
    )
    value_col_by_trait = {
        name: "level_name" if name in dictionary.levels else "amount"
        for name in trait_names
        if name not in rejected_traits
    }
    pivot_exprs = [
        F.max(F.when(F.col("trait") == trait, F.col(value_col))).alias(trait)
        for trait, value_col in value_col_by_trait.items()
    ]
    wide_predictions = result.groupBy("file_id", "sample_ord").agg(
        F.max("sample_id").alias("sample_id"), *pivot_exprs
    )
    write_csv(wide_predictions, f"{run_dir}/result.csv")
    return result


def predict_onnx_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = SCORING_BATCH,
) -> DataFrame:
    """Score every input sample with each trait's ONNX model, regardless of its architecture."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("vcf_lines")
    models = inputs.table("onnx_models")
    return predict_with_onnx(
        spark, lines, models, inputs.dictionary(), None, batch_size, out_dir
    )


def linear_model_outputs(
    spark: SparkSession, data_dir: str, *, batch_size: int = SCORING_BATCH
) -> DataFrame:
    """Return the raw outputs of every linear model for every input sample, without scaling or decoding."""
    inputs = Inputs(spark, data_dir)
    vcf, models = together(spark, inputs.vcf, inputs.linear_models)
    outputs = raw_outputs(genotypes.model_inputs(vcf), models, batch_size)
    return outputs.select(
        "file_id", "sample_ord", "trait", "output_idx", "sample_id", "raw_output"
    )


def _split_file_id_ranges(file_ids: DataFrame, count: int) -> list[tuple[int, int]]:
    """Split `file_ids` into at most `count` inclusive ranges with roughly the same number of files each."""
    quantile_expr = F.percentile_approx(
        "file_id", [step / count for step in range(1, count + 1)]
    )
    min_id, upper_bounds, max_id = file_ids.agg(
        F.min("file_id"), quantile_expr, F.max("file_id")
    ).first()
    if min_id is None:
        return []
    return [
        (prev_end + 1, end)
        for prev_end, end in pairwise(sorted({min_id - 1, *upper_bounds[:-1], max_id}))
    ]


def resume_prediction(
    vcf: VcfFiles,
    predictor: Predictor,
    run: str,
    instalments: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Score the files not yet committed to the run folder, and return all committed predictions.

    Pending files are split into at most `instalments` batches by ID range. Each batch is committed atomically with
    its file list, so the run can be safely interrupted at any point. `stop_after` limits the batches in this call.
    """
    table = AppendTable(vcf.lines.sparkSession, f"{run}/predictions")
    pending_files = Lookup.of(
        table.unseen(vcf.files().table.select("file_id"), "file_id")
    )
    for first_id, last_id in _split_file_id_ranges(pending_files.table, instalments)[
        :stop_after
    ]:
        vcf_batch = vcf.between(first_id, last_id).only(pending_files)
        predictions = predictor.predict(
            genotypes.model_inputs(vcf_batch, predictor.side)
        )
        table.append(
            _select_prediction_columns(predictions),
            sources=vcf_batch.files().table.select("file_id"),
        )
    return (
        table.read()
        if table.version
        else local_frame(table.spark, [], SAMPLE_PREDICTIONS)
    )


def predict_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict in two passes: stop halfway, then resume from the progress committed to the run folder."""
    vcf, predictor = Inputs(spark, data_dir).vcf_and_predictor()
    run_dir = create_next_run_folder(spark, out_dir, "predict")
    resume_prediction(vcf, predictor, run_dir, instalments=2, stop_after=1)
    return resume_prediction(vcf, predictor, run_dir, instalments=1)


def predict_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every requested trait against the input files, the dictionary and the models."""
    inputs = Inputs(spark, data_dir)
    vcf, predictor = inputs.vcf_and_predictor()
    validated = requests.validate_requests(
        inputs.table("predict_requests"), vcf.files(), predictor
    )
    return validated.select(
        "request_id", "trait_ord", "trait", "trait_kind", "status", "n_samples"
    )


def _requests_and_predictions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    vcf, predictor = inputs.vcf_and_predictor()
    validated = stage(
        requests.validate_requests(
            inputs.table("predict_requests"), vcf.files(), predictor
        )
    )
    samples = requests.get_requested_inputs(
        vcf, requests.get_requested_traits(validated), predictor.side
    )
    return validated, requests.predict_requested(samples, predictor)


def _request_bucket(request_id: Column, n_buckets: int) -> Column:
    return F.pmod(F.hash(request_id.cast("bigint")), F.lit(n_buckets))


def predict_requests_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve all requests. Results are bucketed and sorted by request ID to minimize the scan in `fetch_request`."""
    validated, predictions = _requests_and_predictions(Inputs(spark, data_dir))
    run_dir = create_next_run_folder(spark, out_dir, "predict")
    n_buckets = max(MIN_REQUEST_BUCKETS, get_shuffle_partitions(validated))
    files.publish(spark, f"{run_dir}/n_buckets", str(n_buckets).encode())
    bucket = _request_bucket(F.col("request_id"), n_buckets)
    bucketed_results = requests.join_predictions_to_requests(
        validated, predictions
    ).withColumn("bucket", bucket)
    sorted_results = bucketed_results.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "request_id"
    )
    return write_tables(
        run_dir,
        ["bucket"],
        predictions=sorted_results,
        refused=requests.get_rejected_requests(validated),
    ).drop("bucket")


def fetch_request(spark: SparkSession, run: str, request_id: int) -> DataFrame:
    """Read one request's predictions from a run folder written by `predict_requests_run`."""
    bucket = _request_bucket(
        F.lit(request_id), int(files.read_bytes(spark, f"{run}/n_buckets"))
    )
    request_filter = (F.col("bucket") == bucket) & (F.col("request_id") == request_id)
    return (
        spark.read.parquet(f"{run}/predictions").filter(request_filter).drop("bucket")
    )


def prediction_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert monthly batches of served requests into a store of the latest prediction per accession and trait.

    The last batch is replayed to simulate redelivery after a lost acknowledgement.
    """
    store = PredictionStore(
        spark, f"{output_folder(spark, out_dir)}/latest_predictions"
    )
    validated, predictions = _requests_and_predictions(Inputs(spark, data_dir))
    staged_predictions, monthly_batches = together(
        spark,
        lambda: stage(store.first_columns(predictions)),
        lambda: split_by_month(
            requests.get_accepted_requests(validated), "requested_at"
        ),
    )
    for batch in (*monthly_batches, monthly_batches[-1]):
        store.merge(batch, staged_predictions)
    return store.read()


def _cohort_predictions(inputs: Inputs, role: str | None = None) -> DataFrame:
    cohort, predictor = together(inputs.spark, inputs.cohort, inputs.predictor)
    if role:
        predictor = predictor.only(
            predictor.dictionary.ranges
            if role == QUANTITY
            else predictor.dictionary.levels
        )
    return predictor.predict(cohort.select("sample_id", "file_id", "codes"))


def predict_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every scorable trait once per accession, using its latest genotypes in the models' marker order."""
    predictions = _cohort_predictions(Inputs(spark, data_dir))
    predictions = predictions.select(
        "sample_id", "trait", "file_id", "level_name", "amount"
    )
    return write_tables(
        create_next_run_folder(spark, out_dir, "predict"),
        ["trait"],
        predictions=predictions,
    )


def top_candidates(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the top `count` accessions by predicted amount for each quantitative trait."""
    amounts = _cohort_predictions(Inputs(spark, data_dir), QUANTITY).filter(
        "amount IS NOT NULL"
    )
    sort_order = [F.round("amount", 6).desc(), F.asc("sample_id")]
    ranked = top_per_group(amounts, ["trait"], sort_order, count, "candidate_rank")
    return ranked.select("trait", "candidate_rank", "sample_id", "file_id", "amount")


def approx_selection_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the predicted amount an accession needs to rank in the top 1%, 5% or 10% of the cohort."""
    amounts = _cohort_predictions(Inputs(spark, data_dir), QUANTITY).filter(
        "amount IS NOT NULL"
    )
    probabilities = {percent: 1 - percent / 100 for percent in SELECTION_PERCENTS}
    cutoffs = traits.approx_quantiles(amounts, probabilities, rank_error=0.0005)
    return cutoffs.selectExpr(
        "trait", "percent AS top_percent", "n AS n_samples", "amount AS cutoff"
    )


def _join_observed_and_predicted(
    inputs: Inputs, role: str, value_col: str
) -> DataFrame:
    predicted = _cohort_predictions(inputs, role).filter(f"{value_col} IS NOT NULL")
    predicted = Lookup.of(
        predicted.selectExpr("sample_id AS acid", "trait", f"{value_col} AS predicted")
    )
    observed = traits.observations(inputs.records(), inputs.roles().only(role))
    return predicted.join_to(
        observed.withColumnRenamed(value_col, "truth"), ["acid", "trait"]
    )


def quantity_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained regression models against observed amounts, in each trait's original units."""
    scores = metrics.regression_scores(
        _join_observed_and_predicted(Inputs(spark, data_dir), QUANTITY, "amount"),
        ["trait"],
    )
    return scores.selectExpr("trait", "n_rows AS n_pairs", "mean_error", "mse", "r")


def quality_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained classifiers against observed levels, comparing levels by name."""
    pairs = _join_observed_and_predicted(Inputs(spark, data_dir), QUALITY, "level_name")
    scores = metrics.classification_scores(pairs, ["trait"])
    return scores.withColumnsRenamed({"n_rows": "n_pairs", "n_labels": "n_levels"})


def model_marker_importance(
    spark: SparkSession, data_dir: str, *, percent: int = markers.TOP_PERCENT
) -> DataFrame:
    """Return each linear model's top markers, ranked by the variance of their effects across the cohort."""
    inputs = Inputs(spark, data_dir)
    vcf, panel, models = together(spark, inputs.vcf, inputs.panel, inputs.linear_models)
    importance = markers.linear_importance(genotypes.cohort(vcf, panel), panel, models)
    return markers.top_markers(importance, panel, "importance", percent)


def network_marker_importance(
    spark: SparkSession, data_dir: str, *, percent: int = markers.TOP_PERCENT
) -> DataFrame:
    """Return each network's top markers, ranked by input attribution over the whole cohort."""
    inputs = Inputs(spark, data_dir)
    vcf, panel, (networks, _) = together(
        spark, inputs.vcf, inputs.panel, inputs.networks
    )
    importance = markers.network_importance(
        genotypes.cohort(vcf, panel), panel, networks
    )
    return markers.top_markers(
        importance.filter("importance < double('inf')"), panel, "importance", percent
    )
