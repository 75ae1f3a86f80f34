"""Schemas and reader for the breeding programme's Parquet tables, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "vcf_lines": "file_id bigint, line_no bigint, line string, received_at timestamp",
    "marker_panel": "snp_id string, panel_ord int, ref_allele string, alt_allele string",
    "trait_roles": "trait string, trait_role string",
    "trait_sheets": "sheet_id bigint, csv_bytes binary, received_at timestamp",
    "model_traits": "trait string, level_names array<string>, min_value double, max_value double",
    "linear_models": "trait string, output_idx int, bias float, weights array<float>",
    "net_layers": (
        "trait string, layer_no int, layer_op string, kernel int, padding int, stride int,"
        " weights array<float>, biases array<float>"
    ),
    "onnx_models": "trait string, model_bytes binary",
    "predict_requests": "request_id bigint, file_id bigint, traits array<string>, requested_at timestamp",
    "test_outputs": (
        "run_id bigint, trait string, epoch int, batch_no bigint, slot int, acid string, truth double,"
        " outputs array<float>, logged_at timestamp"
    ),
    "epoch_history": (
        "run_id bigint, trait string, epoch int, train_loss double, test_loss double, mse double, r double,"
        " acc double, recall double, prec double, f1_score double, logged_at timestamp"
    ),
    "log_lines": (
        "experiment_id bigint, folder string, file_name string, line_no bigint, line string, logged_at timestamp"
    ),
    # Has record_id, acid, recorded_at and one column per trait, so the schema is inferred from the files.
    "phenotypes": None,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if SCHEMAS[name] else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
