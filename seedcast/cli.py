"""Train on files, predict from files, or run any job on a folder of tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seedcast.errors import InputError
from seedcast.models.onnx import load_onnx_models
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.panel import Panel
from seedcast.operators.scoring import SCORING_BATCH, Predictor
from seedcast.operators.traits import TraitRoles
from seedcast.operators.vcf import VcfFiles
from seedcast.plans import (
    datasets,
    evaluation,
    genotypes,
    logs,
    prediction,
    streams,
    training,
    traits,
)
from seedcast.session import build_session
from seedcast.sources.vcf import read_vcf
from seedcast.storage import files
from seedcast.training.epochs import Settings
from seedcast.training.positional import PositionalRun
from seedcast.training.runs import TrainingRun


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: job
        for module in (
            genotypes,
            traits,
            datasets,
            prediction,
            training,
            evaluation,
            logs,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.job(
        spark, options.data, **({"out_dir": options.out} if "out" in options else {})
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings_kwargs = {name: getattr(options, name) for name in vars(Settings())}
    settings_kwargs["layout"] = (
        options.layout and files.read_bytes(spark, options.layout).decode()
    )
    roles = TraitRoles.from_yaml(spark, options.roles)
    inputs = (
        spark,
        options.vcf,
        options.records,
        roles,
        Settings(**settings_kwargs),
        options.out,
    )
    if options.by_position:
        run = training.train_by_position(*inputs)
    else:
        run = training.train_traits(
            *inputs,
            options.panel and Panel.from_table(spark.read.parquet(options.panel)),
        )
    print(f"saved in {run.folder}")
    return run.fitted() if options.by_position else run.evaluation.read()


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return TrainingRun(spark, options.run).train().evaluation.read()


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.run and PositionalRun.is_in(spark, options.run):
        vcf = VcfFiles.index(read_vcf(spark, options.vcf), strict=options.strict)
        return PositionalRun(spark, options.run).predict(vcf, options.out)
    if options.run:
        run = TrainingRun(spark, options.run)
        if options.unphased and not run.settings.unphased:
            raise InputError(f"{options.run} was trained without --unphased")
        predictor, panel, options.unphased = (
            run.predictor(),
            run.panel(),
            run.settings.unphased,
        )
    else:
        model_dir, levels_path, ranges_path = options.onnx
        models, load_errors = load_onnx_models(
            spark, model_dir, options.traits, options.side
        )
        for trait, error in load_errors.items():
            print(f"skipping {trait}, {error}")
        predictor = Predictor(
            models, TraitDictionary.from_yaml(spark, levels_path, ranges_path)
        )
        panel = None
    selected_traits = options.traits or list(predictor.scorable)
    read_options = {"strict": options.strict, "unphased": options.unphased}
    return prediction.predict_traits(
        spark,
        options.vcf,
        predictor,
        selected_traits,
        options.batch_size,
        options.out,
        panel,
        **read_options,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("seedcast", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    defaults = Settings()

    train = commands.add_parser(
        "train", help="train a model per trait from VCF files and a trait CSV file"
    )
    train.set_defaults(action=_train)
    train.add_argument("--vcf", required=True, help="a file, glob or folder")
    train.add_argument(
        "--records",
        required=True,
        help="a GBK CSV file with an acid column and a column per trait",
    )
    train.add_argument(
        "--roles",
        required=True,
        help="a YAML file that lists quantity (n) and quality (p) traits",
    )
    train.add_argument(
        "--out", required=True, help="the folder that gets train/train<n>"
    )
    train.add_argument(
        "--layout", help="a network layout file; without one, models are linear"
    )
    markers = train.add_mutually_exclusive_group()
    markers.add_argument(
        "--panel",
        help="a Parquet table of the markers to read; default: those of all files",
    )
    markers.add_argument(
        "--by-position",
        action="store_true",
        help="train linear models for each layout of markers",
    )
    train.add_argument(
        "--strict",
        action="store_true",
        help="fail on records without a genotype and on empty calls",
    )
    train.add_argument(
        "--unphased", action="store_true", help="code 1/0 and 1|0 like 0/1"
    )
    train.add_argument(
        "--keep-first-best",
        action="store_true",
        help="keep the first best epoch, whatever its r",
    )
    train.add_argument(
        "--resumable", action="store_true", help="store the state after each epoch"
    )
    for name in ("train_share", "epochs", "batch_size", "weight_decay", "seed", "side"):
        default = getattr(defaults, name)
        flag = f"--{name.replace('_', '-')}"
        train.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )

    resume = commands.add_parser("resume", help="finish a stopped training run")
    resume.set_defaults(action=_resume)
    resume.add_argument("run", help="the run's folder")

    predict = commands.add_parser(
        "predict", help="predict traits for the samples of VCF files"
    )
    predict.set_defaults(action=_predict)
    predict.add_argument("--vcf", required=True, help="a file, glob or folder")
    predict.add_argument(
        "--out", required=True, help="the folder that gets predict/predict<n>"
    )
    models = predict.add_mutually_exclusive_group(required=True)
    models.add_argument("--run", help="the folder of a finished training run")
    models.add_argument(
        "--onnx",
        nargs=3,
        metavar=("FOLDER", "LEVELS", "RANGES"),
        help="models and their YAML files",
    )
    predict.add_argument("--traits", nargs="+", help="default: all that can be scored")
    predict.add_argument("--batch-size", type=int, default=SCORING_BATCH)
    predict.add_argument(
        "--side",
        type=int,
        default=defaults.side,
        help="the image side of the ONNX models",
    )
    predict.add_argument(
        "--strict", action="store_true", help="fail if any VCF line is rejected"
    )
    predict.add_argument(
        "--unphased",
        action="store_true",
        help="code 1/0 and 1|0 like 0/1; a run sets this itself",
    )

    job_command = commands.add_parser("job", help="run a job on a folder of tables")
    jobs = job_command.add_subparsers(required=True, metavar="NAME")
    for name, job in get_table_jobs().items():
        description = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.set_defaults(action=_run_job, job=job)
        job_parser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        if "out_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--out", help="default: a new folder under spark.checkpoint.dir"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark_conf = dict(entry.split("=", 1) for entry in options.conf)
    options.action(
        SparkSession.getActiveSession() or build_session(options.master, spark_conf),
        options,
    ).show()
