"""Prediction requests, each specifying one VCF file and the traits to predict for its samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.operators import genotypes, tiles
from seedcast.operators.bounded import local_frame
from seedcast.operators.joins import Lookup, salted_join
from seedcast.operators.scoring import Predictor
from seedcast.operators.vcf import VcfFiles

PREDICTION_COLUMNS = (
    "request_id",
    "sample_ord",
    "trait",
    "file_id",
    "sample_id",
    "level_name",
    "amount",
)
PREDICTION_JOIN_KEYS = ("file_id", "trait", "stripe")


def validate_requests(
    requests_df: DataFrame, file_lookup: Lookup, predictor: Predictor
) -> DataFrame:
    """Return one row per request and distinct trait, in requested order, with a `status` of `ok` or the first error."""
    dictionary = predictor.dictionary
    trait_kinds = {
        **dict.fromkeys(dictionary.ranges, "range"),
        **dict.fromkeys(dictionary.levels, "level"),
    }
    trait_rows = [
        (trait, kind, predictor.status(trait)) for trait, kind in trait_kinds.items()
    ]
    traits_df = local_frame(
        requests_df.sparkSession,
        trait_rows,
        "trait string, trait_kind string, trait_status string",
    )
    exploded_df = (
        requests_df.selectExpr(
            "request_id",
            "file_id",
            "requested_at",
            "array_distinct(array_compact(traits)) AS traits",
        )
        .distinct()
        .selectExpr(
            "* EXCEPT (traits)", "posexplode_outer(traits) AS (trait_ord, trait)"
        )
        .join(F.broadcast(traits_df), "trait", "left")
    )
    status_expr = """CASE WHEN trait IS NULL THEN 'no_traits' WHEN n_samples IS NULL THEN 'no_file'
                     WHEN n_samples = 0 THEN 'bad_file' ELSE coalesce(trait_status, 'unknown_trait') END AS status"""
    joined_df = file_lookup.select("file_id", "n_samples").join_to(
        exploded_df, ["file_id"], "left"
    )
    return joined_df.selectExpr("* EXCEPT (trait_status)", status_expr).fillna(
        {"trait_ord": 0, "n_samples": 0}
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status != 'ok'").selectExpr(
        "request_id", "file_id", "trait", "status AS reason"
    )


def get_accepted_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status = 'ok'").select(
        "request_id", "requested_at", "file_id", "trait", "n_samples"
    )


def get_requested_traits(validated_df: DataFrame) -> Lookup:
    """Collect the distinct `traits` requested per file. The sets stay small because each trait must have a model."""
    return Lookup.of(
        get_accepted_requests(validated_df)
        .groupBy("file_id")
        .agg(F.expr("collect_set(trait) AS traits"))
    )


def get_requested_inputs(
    vcf: VcfFiles, requested_traits: Lookup, image_size: int
) -> DataFrame:
    """Return model inputs and `traits` for the files in `requested_traits`. Other files are not transposed."""
    requested_vcf = vcf.only(requested_traits)
    samples_df = requested_traits.join_to(
        requested_vcf.samples().select("file_id", "sample_ord", "sample_id"),
        ["file_id"],
    )
    return genotypes.model_inputs(requested_vcf, image_size, samples_df)


def predict_requested(inputs_df: DataFrame, predictor: Predictor) -> DataFrame:
    """Score each sample once for each of its `traits`, regardless of the number of requests."""
    return predictor.predict(inputs_df, "traits").withColumn(
        "stripe", tiles.stripe_index()
    )


def explode_stripes(requests_df: DataFrame) -> DataFrame:
    """Explode each row by its file's sample stripes, so that a wide file is spread across multiple join keys."""
    return requests_df.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), tiles.stripe_index("n_samples - 1")))
    )


def join_predictions_to_requests(
    validated_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Join the output of `predict_requested` to accepted requests, salting frequently requested files to limit skew."""
    joined_df = salted_join(
        explode_stripes(get_accepted_requests(validated_df)),
        predictions_df,
        PREDICTION_JOIN_KEYS,
        fan_out=tiles.STRIPE_SAMPLES,
    )
    return joined_df.select(*PREDICTION_COLUMNS)
