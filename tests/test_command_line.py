import numpy as np
import pytest
from odd_tables import header, variant, write_tables
from support import build_reference_tensor, make_onnx_matmul_model

from seedcast.cli import main
from seedcast.errors import InputError

CALLS = np.array(["1/1", "0/1", "0/0"])


def write_vcf(path, codes, positions):
    lines = [header(*(f"s{i}" for i in range(len(codes))))]
    path.write_text(
        "\n".join(
            lines + [variant("c", pos, *CALLS[codes[:, pos]]) for pos in positions]
        )
    )
    return str(path)


def test_train_then_predict_on_reordered_vcf(spark, tmp_path):
    train_codes, test_codes = np.split(
        np.random.default_rng(0).integers(0, 3, (330, 12)), [300]
    )
    records = [
        f"s{i},{40 + 5 * sample_codes[2]},{'褐白'[int(sample_codes[7] == 0)]}"
        for i, sample_codes in enumerate(train_codes)
    ]
    (tmp_path / "traits.csv").write_bytes(
        "\n".join(["acid,starch,husk", *records]).encode("gbk")
    )
    (tmp_path / "roles.yaml").write_text("n:\n  [starch]\np:\n  [husk]\n")
    io_args = [
        "--records",
        f"{tmp_path}/traits.csv",
        "--roles",
        f"{tmp_path}/roles.yaml",
        "--out",
        str(tmp_path),
    ]
    main(
        [
            "train",
            "--vcf",
            write_vcf(tmp_path / "known.vcf", train_codes, range(12)),
            *io_args,
            "--epochs",
            "8",
        ]
    )
    run_dir = f"{tmp_path}/train/train1"
    main(["resume", run_dir])
    main(
        [
            "predict",
            "--vcf",
            write_vcf(tmp_path / "new.vcf", test_codes, range(11, -1, -1)),
            "--run",
            run_dir,
            "--out",
            str(tmp_path),
        ]
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/predict/predict1/predictions")
        .orderBy("sample_ord")
        .collect()
    )
    assert [row.husk for row in rows] == [
        "褐白"[int(sample_codes[7] == 0)] for sample_codes in test_codes
    ]
    assert [row.starch for row in rows] == pytest.approx(
        40 + 5 * test_codes[:, 2], abs=0.5
    )


@pytest.mark.parametrize("markers", ["--panel", "--by-position"])
def test_predict_reuses_genotype_encoding_from_training(spark, tmp_path, markers):
    is_carrier = np.arange(200) % 2
    sample_names = [f"s{i}" for i in range(200)]
    for name, carrier_call in (("known", "0/1"), ("new", "1|0")):
        causal_variant = variant("c", 1, *np.where(is_carrier, carrier_call, "0/0"))
        (tmp_path / f"{name}.vcf").write_text(
            "\n".join(
                [header(*sample_names), causal_variant, variant("c", 2, *["1/1"] * 200)]
            )
        )
    records = [
        f'{name},"a note\nof two lines",{"ab"[carrier]}'
        for name, carrier in zip(sample_names, is_carrier)
    ]
    (tmp_path / "traits.csv").write_text(
        "\n".join(["acid,notes,husk", *records, "s1,too,many,cells"])
    )
    (tmp_path / "roles.yaml").write_text("p: [husk]")
    panel_path = (
        write_tables(tmp_path / "tables", marker_panel=[("c_1", 5, "A", "G")])
        + "/marker_panel.parquet"
    )
    io_args = [
        "--vcf",
        f"{tmp_path}/known.vcf",
        "--records",
        f"{tmp_path}/traits.csv",
        "--out",
        str(tmp_path),
    ]
    options = [
        "--roles",
        f"{tmp_path}/roles.yaml",
        "--unphased",
        markers,
        *[panel_path] * (markers == "--panel"),
    ]
    main(["train", *io_args, *options])
    main(
        [
            "predict",
            "--vcf",
            f"{tmp_path}/new.vcf",
            "--run",
            f"{tmp_path}/train/train1",
            "--out",
            str(tmp_path),
        ]
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/predict/predict1/predictions")
        .orderBy("sample_ord")
        .collect()
    )
    assert [row["husk" if markers == "--panel" else "level_name"] for row in rows] == [
        "ab"[carrier] for carrier in is_carrier
    ]
    assert spark.read.parquet(f"{tmp_path}/train/train1/splits").count() == 200
    assert [
        row.record_id
        for row in spark.read.parquet(
            f"{tmp_path}/train/train1/ragged_records"
        ).collect()
    ] == [201]
    (tmp_path / "traits.csv").write_text("acid,husk\nnever typed,a")
    with pytest.raises(InputError, match="no genotype"):
        main(["train", *io_args, *options, "--strict"])


def test_predict_with_onnx_models(spark, tmp_path):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 3, (9, 7))
    weights = rng.integers(-99, 99, (75, 4))
    (tmp_path / "starch_best.onnx").write_bytes(make_onnx_matmul_model(weights[:, :1]))
    (tmp_path / "petal_best.onnx").write_bytes(make_onnx_matmul_model(weights[:, 1:]))
    (tmp_path / "levels.yaml").write_text("petal: {0: a, 1: b, 2: c}")
    (tmp_path / "ranges.yaml").write_text("starch: {min: 10, max: 12}")
    model_args = [
        "--onnx",
        str(tmp_path),
        f"{tmp_path}/levels.yaml",
        f"{tmp_path}/ranges.yaml",
        "--side",
        "5",
    ]
    main(
        [
            "predict",
            "--vcf",
            write_vcf(tmp_path / "new.vcf", codes, range(7)),
            *model_args,
            "--out",
            str(tmp_path),
        ]
    )
    outputs = (
        np.array(
            [
                build_reference_tensor("".join(map(str, sample + 1)), 5).ravel()
                for sample in codes
            ]
        )
        @ weights
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/predict/predict1/predictions")
        .orderBy("sample_ord")
        .collect()
    )
    assert [(row.starch, row.petal) for row in rows] == [
        (sample[0] * 2 + 10, "abc"[sample[1:].argmax()]) for sample in outputs
    ]


def test_runs_job_by_name(spark, odd_dir, tmp_path, capsys):
    main(["job", "trait_ranges", "--data", odd_dir])
    assert "plot_m2" in capsys.readouterr().out
    main(["job", "best_epoch_report", "--data", odd_dir, "--out", str(tmp_path)])
    skip_counts_df = (
        spark.read.parquet(f"{tmp_path}/report/report1/skipped")
        .groupBy("reason")
        .count()
    )
    assert dict(skip_counts_df.collect()) == {"unknown_trait": 10, "no_score": 2}
