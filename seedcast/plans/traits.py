"""Jobs that ingest, validate and convert trait records."""

from pyspark.sql import DataFrame, SparkSession

from seedcast.operators import genotypes, traits
from seedcast.operators.bounded import require_empty
from seedcast.operators.datasets import TRAIN_SHARE
from seedcast.operators.dictionary import detect_drift, fit_labels
from seedcast.operators.sheets import Sheets, parse_records
from seedcast.operators.stores import TraitValueStore, split_by_month
from seedcast.operators.traits import QUANTITY, TraitRoles
from seedcast.plans.inputs import Inputs
from seedcast.sources.text_files import source_path_tables
from seedcast.sources.trait_files import as_records, as_sheets
from seedcast.storage.workspace import (
    create_next_run_folder,
    output_folder,
    together,
    write_table,
    write_tables,
)

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def convert_traits(
    spark: SparkSession,
    source: str | DataFrame,
    roles: TraitRoles,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert a trait table or GBK-encoded CSV file to training labels.

    Writes the labels, dictionaries, traits without a compatible column and ragged records to a new run folder.
    """
    records, ragged_records = as_records(spark, source, roles)
    dictionary, labelled = fit_labels(records, roles)
    run_dir = create_next_run_folder(spark, out_dir, "convert")
    dictionary.save(spark, f"{run_dir}/configs")
    return write_tables(
        run_dir,
        labels=labelled.select("record_id", "trait", "acid", "trait_role", "label"),
        traits_without_column=roles.to_frame(spark).subtract(
            roles.fitting(records).to_frame(spark)
        ),
        ragged_records=ragged_records,
    )


def trait_conversion_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a training label for every observation: a level index, or an amount min-max scaled to [0, 1]."""
    inputs = Inputs(spark, data_dir)
    return convert_traits(spark, inputs.records(), inputs.roles(), out_dir)


def trait_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level dictionary of each qualitative trait, indexed in order of first appearance."""
    inputs = Inputs(spark, data_dir)
    return traits.levels(inputs.records(), inputs.roles())


def trait_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range dictionary used to min-max scale each quantitative trait and inverse-transform predictions."""
    inputs = Inputs(spark, data_dir)
    return traits.ranges(inputs.records(), inputs.roles())


def approx_trait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quantitative trait's quantiles, to show how much outliers widen the scaling range."""
    inputs = Inputs(spark, data_dir)
    amounts = traits.observations(inputs.records(), inputs.roles().only(QUANTITY))
    quantiles = traits.approx_quantiles(
        amounts,
        {percent: percent / 100 for percent in QUANTILE_PERCENTS},
        rank_error=0.001,
    )
    return quantiles.selectExpr("trait", "percent AS pct", "n AS n_observed", "amount")


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' dictionary with current records; report new, renumbered and unseen levels, and outliers."""
    inputs = Inputs(spark, data_dir)
    return detect_drift(inputs.records(), inputs.roles(), inputs.dictionary())


def unmatched_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report IDs with traits but no genotype, and vice versa. Strict mode then fails if any genotype is missing."""
    inputs = Inputs(spark, data_dir)
    unmatched = traits.find_unmatched_ids(
        inputs.records(), genotypes.genotyped_samples(inputs.vcf())
    )
    report = write_table(
        unmatched, f"{create_next_run_folder(spark, out_dir, 'check')}/unmatched"
    )
    if strict:
        require_empty(
            report.filter("problem = 'no_genotype'"), "some accessions have no genotype"
        )
    return report


def trait_coverage(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Report each trait's genotype coverage and whether its data is ready for a train/test split."""
    inputs = Inputs(spark, data_dir)
    vcf, roles = together(spark, inputs.vcf, inputs.roles)
    return traits.training_readiness(
        inputs.records(), roles, genotypes.genotyped_samples(vcf), train_share
    )


def ingest_sheets(
    spark: SparkSession,
    source: str | DataFrame,
    roles: TraitRoles,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest GBK-encoded CSV files from a folder or a DataFrame of their bytes, quarantining unparseable data."""
    raw_sheets = as_sheets(spark, source)
    sheets = Sheets.parse(raw_sheets, roles)
    return write_tables(
        create_next_run_folder(spark, out_dir, "ingest"),
        values=sheets.values().drop("received_at"),
        quarantine=sheets.quarantine(),
        **source_path_tables(raw_sheets, "sheet_id"),
    )


def trait_sheet_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all input sheets, regardless of schema, into one long-format table typed by trait role."""
    inputs = Inputs(spark, data_dir)
    return ingest_sheets(spark, inputs.table("trait_sheets"), inputs.roles(), out_dir)


def trait_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input sheet can be loaded, along with its validation errors."""
    inputs = Inputs(spark, data_dir)
    return Sheets(parse_records(inputs.table("trait_sheets"), inputs.roles())).report()


def phenotype_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a store of current values from the trait table, then upsert the sheets in monthly batches.

    The last batch is replayed to simulate redelivery after a lost acknowledgement.
    """
    inputs = Inputs(spark, data_dir)
    store_dir = output_folder(spark, out_dir)
    roles = inputs.roles()
    store = TraitValueStore(spark, store_dir)
    _, monthly_batches = together(
        spark,
        lambda: store.start(traits.observations(inputs.records(), roles)),
        lambda: split_by_month(
            parse_records(inputs.table("trait_sheets"), roles), "received_at"
        ),
    )
    for batch in (*monthly_batches, monthly_batches[-1]):
        store.merge(Sheets(batch))
    return store.read().drop("n_values")
