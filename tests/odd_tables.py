"""Synthetic test tables for a small breeding programme. Nearly every row is an edge case."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
VCF_FIXED_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
TENSOR_SIZE = 3 * 206 * 206

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
FLOATS = pa.list_(pa.float32())
TEXTS = pa.list_(pa.string())
AMOUNT_COLUMNS = ("starch", "fibre", "stalk_cm", "d1", "harvest", "plot_m2")
TEXT_COLUMNS = ("petal", "habit", "husk", "ripening", "rd1", "notes")
METRIC_COLUMNS = (
    "train_loss",
    "test_loss",
    "mse",
    "r",
    "acc",
    "recall",
    "prec",
    "f1_score",
)

TABLE_SCHEMAS = {
    "vcf_lines": dict(file_id=LONG, line_no=LONG, line=TEXT, received_at=TIME),
    "marker_panel": dict(snp_id=TEXT, panel_ord=INT, ref_allele=TEXT, alt_allele=TEXT),
    "phenotypes": dict(
        record_id=LONG,
        acid=TEXT,
        **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
        **dict.fromkeys(TEXT_COLUMNS, TEXT),
        recorded_at=TIME,
    ),
    "trait_roles": dict(trait=TEXT, trait_role=TEXT),
    "trait_sheets": dict(sheet_id=LONG, csv_bytes=pa.binary(), received_at=TIME),
    "model_traits": dict(
        trait=TEXT, level_names=TEXTS, min_value=DOUBLE, max_value=DOUBLE
    ),
    "linear_models": dict(
        trait=TEXT, output_idx=INT, bias=pa.float32(), weights=FLOATS
    ),
    "net_layers": dict(
        trait=TEXT,
        layer_no=INT,
        layer_op=TEXT,
        kernel=INT,
        padding=INT,
        stride=INT,
        weights=FLOATS,
        biases=FLOATS,
    ),
    "onnx_models": dict(trait=TEXT, model_bytes=pa.binary()),
    "predict_requests": dict(
        request_id=LONG, file_id=LONG, traits=TEXTS, requested_at=TIME
    ),
    "test_outputs": dict(
        run_id=LONG,
        trait=TEXT,
        epoch=INT,
        batch_no=LONG,
        slot=INT,
        acid=TEXT,
        truth=DOUBLE,
        outputs=FLOATS,
    )
    | dict(logged_at=TIME),
    "epoch_history": dict(
        run_id=LONG,
        trait=TEXT,
        epoch=INT,
        **dict.fromkeys(METRIC_COLUMNS, DOUBLE),
        logged_at=TIME,
    ),
    "log_lines": dict(
        experiment_id=LONG,
        folder=TEXT,
        file_name=TEXT,
        line_no=LONG,
        line=TEXT,
        logged_at=TIME,
    ),
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to Parquet in shuffled row order. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        rows = random.Random(1).sample(tables.get(name, []), len(tables.get(name, [])))
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2025, 1, 31, 23, tzinfo=timezone.utc) + timedelta(days=day_offset)


def header(*sample_names: str) -> str:
    return "\t".join([VCF_FIXED_HEADER, *sample_names])


def variant(chrom: str, pos: object, *calls: str, alleles: str = "A\tG") -> str:
    return "\t".join([chrom, str(pos), ".", alleles, ".", "PASS", "注=1", "GT", *calls])


def _vcf_lines(rng: random.Random) -> list[tuple]:
    files = {
        1: [
            "##fileformat=VCFv4.3",
            variant("##early", 1, "1/1", "1/1", "1/1", "1/1", "1/1"),
            "",
            header("s", "s", "s.1", "", "check"),
            variant("c1", 3, "1/1", "0|1", "1|0", "./.", "1/10"),
            variant("c1", 1, "", "1", "0/1:99", "1|1:7", ""),
            "",
            variant("c1", 3, "0/0", "0/0", "1/1", "1/1", "0/1", alleles="G\tA"),
            variant("##late", 1, "1/1", "1/", ".", "型/1", " 1/1"),
            "##short",
            variant("", 2, "0/1", "0/1", "0/1", "0/1", "0/1"),
            variant("c1", "", "1/1", "1/1", "1/1", "1/1", "1/1\r"),
            variant("c1", 2, "1/1", "1/1", "1/1", "1/1", "1/1", ""),
            variant("c1", 2, "1/1"),
            variant("C1", 4, "0/1", "1/1", "0/0", "1/2", "1/0"),
            header("a", "b", "c", "d", "e"),
            "",
        ],
        2: [header("a0", "lonely")],
        3: ["##only", "", "##meta"],
        4: [
            "##x",
            variant("c1", 1, "1/1"),
            "",
            header("a1"),
            "##y",
            variant("c1", 1, "1/1"),
        ],
        5: [VCF_FIXED_HEADER, variant("c1", 1)],
        6: [
            "\N{ZERO WIDTH NO-BREAK SPACE}##fileformat=VCFv4.3",
            header("a2"),
            variant("c1", 1, "1/1"),
        ],
        7: [header("check", "off panel"), variant("c9", 9, "1/1", "0/1")],
        8: [
            header("check", "uncalled"),
            *[variant("c1", pos, "0/1", "./.") for pos in (7, 1, 2, 3, 4, 5, 6)],
        ],
    }
    calls = ["1/1", "0/1", "0/0", "0/0", "1|1", "./.", ""]
    for file_id in range(10, 20):
        sample_names = ["check", *(f"a{i}" for i in rng.sample(range(40), 6))]
        positions = rng.choices(range(1, 9), k=9)
        files[file_id] = [
            header(*sample_names),
            *(variant("c1", pos, *rng.choices(calls, k=7)) for pos in positions),
        ]
    return [
        (
            file_id,
            i * i - 20,
            line,
            timestamp_for_day(
                file_id % 3 * 16 - (0 if line.startswith("#C") else i * 3)
            ),
        )
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _phenotypes(rng: random.Random) -> list[tuple]:
    acids = [
        *(f"a{i}" for i in range(45)),
        *["check"] * 25,
        None,
        None,
        "",
        " a1",
        "A1",
        "s.1",
        "lonely",
    ]
    rows = []
    for i, acid in enumerate(rng.sample(acids, len(acids))):
        starch = rng.choice(
            [rng.gauss(40, 5), rng.gauss(40, 5), rng.gauss(40, 5), None, NAN, -INF]
        )
        numeric_values = (
            starch,
            1e6 + rng.random(),
            None,
            {"": 3.0, "A1": 9.0}.get(acid),
            1.0,
            6.0,
        )
        petal = (
            "once"
            if acid == "s.1"
            else rng.choice(["violet", "Violet", "violet ", "no", "褐色", "", None])
        )
        text_values = (
            petal,
            "bush",
            None,
            rng.choice(["007", "1e3"]),
            "x",
            rng.choice(["a: b\n'c'\x85", " ", None]),
        )
        rows.append(
            (i * 7 - 100, acid, *numeric_values, *text_values, timestamp_for_day(-i))
        )
    return rows


def sheet_rows() -> list[tuple]:
    # Synthetic CSV files, intentionally malformed.
    csv_texts = [
        'acid,starch,petal,extra\r\n007, 4.1e+01 ,"weak, wilted",x\r\n\r\na1,41d,"NA",\r\n'
        "NA,1,x,y\r\na2,1\r\n007,2,褐色,",
        'petal,acid\n"two\nlines ""quoted""",a1\n5" pot,a3\n"closed"tail,a4\n'
        'lone\rreturn,a5\n""\n \nx,"never closed\n,\n',
        'acid,starch,fibre\na1,1e999,-.5\na1,nan,5.\na1,inf,+7\ncheck, ,0x10\na2,"4,1",１\n',
        "\n\r\n",
        "",
        "Acid,starch\na1,1\n",
        "acid,starch,starch\na1,1,2\n",
        '\n\n"acid"',
        "acid,starch,habit\n007,3,bush\na3,4,bush\n",
        "acid,starch,habit\n007,5,\n",
    ]
    rows = [
        (sheet_id, text.encode("gbk"), timestamp_for_day(sheet_id % 3 * 16))
        for sheet_id, text in enumerate(csv_texts)
    ]
    return [
        *rows,
        (20, b"acid,starch\na1,\xff\xff\n", timestamp_for_day(0)),
        (21, b"acid,starch\n007,9\n", timestamp_for_day(-40)),
    ]


def _linear_models(rng: random.Random) -> list[tuple]:
    def make_weights(length: int = TENSOR_SIZE, *leading_values: float | None) -> list:
        values = [0.0] * length
        for i in rng.sample(range(length), min(length, 30)):
            values[i] = rng.randint(-64, 64) / 64
        return [*leading_values, *values[len(leading_values) :]]

    tied_weights = make_weights()
    return [
        ("starch", 0, 0.5, make_weights(TENSOR_SIZE, None) + [9.0]),
        ("starch", 1, 0.5, make_weights(50_000)),
        ("fibre", 1, 0.5, make_weights()),
        ("d1", 0, 0.25, []),
        ("harvest", 0, 0.0, make_weights()),
        ("stalk_cm", 0, 0.0, make_weights(40, INF)),
        ("petal", 0, 0.0, tied_weights),
        ("petal", 1, 0.0, tied_weights),
        ("petal", 3, 0.125, make_weights()),
        ("petal", 7, -1.0, make_weights()),
        ("ripening", 0, 0.0, make_weights()),
        ("ripening", 1, 0.0, make_weights()),
        ("habit", 0, 0.0, make_weights(40, NAN)),
        ("vigour", 0, 0.0, make_weights(10)),
    ]


def _net_layers(rng: random.Random) -> list[tuple]:
    def make_params(count: int) -> list[float]:
        return [rng.randint(-8, 8) / 16 for _ in range(count)]

    relu = ("relu", 0, 0, 0, [], [])
    conv1 = ("conv", 5, 2, 9, make_params(2 * 3 * 25), make_params(2))
    conv2 = ("conv", 4, 3, 5, make_params(3 * 2 * 16), make_params(3))
    networks = {
        "starch": [conv1, relu, conv2, ("linear", 0, 0, 0, make_params(108), [0.5])],
        "ripening": [
            conv1,
            ("linear", 0, 0, 0, make_params(3174), make_params(3)),
            relu,
            ("linear", 0, 0, 0, make_params(6), [0, 0]),
        ],
        "vigour": [conv1, ("linear", 0, 0, 0, make_params(1058), [0.0])],
        "fibre": [conv1, relu],
        "d1": [
            conv1,
            ("pool", 2, 0, 2, [], []),
            ("linear", 0, 0, 0, make_params(1058), [0.0]),
        ],
        "petal": [conv1, ("linear", 0, 0, 0, make_params(1057), [0.0])],
        "habit": [conv1, ("linear", 0, 0, 0, [None, *make_params(1057)], [0.0])],
        "harvest": [
            ("conv", 1, 0, 0, make_params(3), [0.0]),
            ("linear", 0, 0, 0, make_params(1), [0.0]),
        ],
    }
    return [
        (trait, i * 10, *layer)
        for trait, layers in networks.items()
        for i, layer in enumerate(layers)
    ]


def _requests() -> list[tuple]:
    rows = [
        (
            1,
            1,
            ["petal", None, "starch", "petal", "Starch", "aroma", "vigour"],
            timestamp_for_day(0),
        ),
        (2, None, ["starch"], timestamp_for_day(1)),
        (3, 99, ["starch"], timestamp_for_day(2)),
        (4, 4, ["starch"], timestamp_for_day(3)),
        (5, 2, ["starch", "habit"], timestamp_for_day(40)),
        (6, 1, None, timestamp_for_day(5)),
        (7, 1, [], timestamp_for_day(6)),
        (8, None, [None], timestamp_for_day(7)),
        (9, 1, ["starch"], timestamp_for_day(0)),
        *(
            (
                request_id,
                10 + request_id % 2,
                ["starch", "ripening"],
                timestamp_for_day(50 - request_id),
            )
            for request_id in range(10, 30)
        ),
    ]
    return rows + rows[:5]


def _test_outputs(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id, trait, n_outputs in [
        (1, "starch", 1),
        (1, "petal", 4),
        (2, "harvest", 1),
        (2, "ripening", 2),
    ]:
        for epoch in (1, 2, 5):
            for batch_no in (-4, 0, 1, 2, 9, 2**40):
                for slot in range(rng.randint(1, 3)):
                    outputs = [
                        rng.choice([0.0, 1.0, 5000.0, rng.gauss(0, 1)])
                        for _ in range(n_outputs)
                    ]
                    truth = (
                        float(rng.randrange(min(n_outputs, 3)))
                        if n_outputs > 1
                        else rng.random()
                    )
                    rows.append(
                        (
                            run_id,
                            trait,
                            epoch,
                            batch_no,
                            slot,
                            rng.choice(["a1", None]),
                            truth,
                            outputs,
                        )
                    )
    invalid_rows = [
        (None, [1, 2]),
        (NAN, [1, 2]),
        (0.5, [1, 2]),
        (2, [1, 2]),
        (-1, [1, 2]),
        (1e300, [1, 2]),
        (0, None),
    ]
    invalid_rows += [(0, []), (0, [1]), (0, [1, None]), (0, [NAN, 1]), (0, [1, -INF])]
    rows += [
        (2, "ripening", 1, 3, slot, "a1", *row) for slot, row in enumerate(invalid_rows)
    ]
    rows += [
        (3, "starch", epoch, 0, slot, "a1", slot / 3, [0.1])
        for epoch in (1, 2)
        for slot in range(3)
    ]
    rows += [
        (4, "starch", 1, 0, 0, "a1", 1e12, [1e30]),
        (4, "nothing", 1, 0, 0, "a1", 0.0, [0.0]),
    ]
    rows += [(5, "ripening", epoch, 0, 0, "a1", 1.0, [3e38, -3e38]) for epoch in (4, 3)]
    timestamped_rows = [(*row, timestamp_for_day(rng.random())) for row in rows]
    return timestamped_rows + timestamped_rows[::3]


def _epoch_history(rng: random.Random) -> list[tuple]:
    values_by_run = {
        1: [0.25, 0.5, 0.5, 0.75],
        2: [-0.5, -0.25],
        3: [0.0],
        4: [0.5] * 8 + [None, NAN, INF],
        5: [NAN],
    }
    rows = [
        (
            run_id,
            trait,
            epoch,
            *rng.choices(metric_values, k=8),
            timestamp_for_day(rng.random()),
        )
        for run_id, metric_values in values_by_run.items()
        for trait in ("starch", "petal", "rd1", "Starch")
        for epoch in rng.sample(range(1, 15), 8)
    ]
    rows += [
        (run_id, "starch", 1, *[0.75] * 8, timestamp_for_day(0))
        for run_id in range(6, 20)
    ]
    return rows + rows[::4]


def _log_lines(rng: random.Random) -> list[tuple]:
    def make_metric_line(prefix: str) -> str:
        return f"{prefix} | " + ",".join(
            f"k: {rng.uniform(-0.2, 1):.3f}" for _ in range(6)
        )

    edge_case_lines = [
        "d1 | a:nan,b:1e999,c:2d,d,e:,f:1:2",
        "d1 | \t ",
        "d1 |",
        "d1 | a:1 | b:2,c:3",
        "x | d1",
        "",
        "d1\t| a:1",
    ]
    edge_case_lines += [
        "rd1 | a:1,b:1,c:1",
        "fibre | a:0,b:0,c:0,d:0,e:0,f:0\t ",
        "D1 | a:1",
        "petal d1 d1 | a:+1.e-1 ,b: .5\r",
    ]
    file_names = [
        "2000_out.txt",
        "5000_out.txt",
        "05000_out.txt",
        "10000_out.txt",
        "_a b+c%2F/é=:.gz",
        "1234567890_out.txt",
    ]
    logs = {}
    for folder in ("qualitative_trait", "quantitative_trait", "other"):
        for file_name in file_names:
            body = [
                make_metric_line(rng.choice(["epoch 1 of d1", "petal"]))
                for _ in range(rng.randint(2, 8))
            ] + edge_case_lines
            logs[rng.choice([1, 1, -2]), folder, file_name] = rng.sample(
                body, len(body)
            )
    logs[3, "quantitative_trait", "8000_out.txt"] = [
        make_metric_line("d1") for _ in range(150)
    ]
    logs[3, "qualitative_trait", "8000_out.txt"] = []
    logs[3, "qualitative_trait", "2000_out.txt"] = [make_metric_line("d1")]
    rows = [
        (*log_key, i * 2 - 9, line, timestamp_for_day(rng.random()))
        for log_key, body in logs.items()
        for i, line in enumerate(
            [*[make_metric_line("d1")] * 16, *body, make_metric_line("d1"), ""]
        )
    ]
    rows.append(
        (
            4,
            "qualitative_trait",
            "short.txt",
            1,
            make_metric_line("d1"),
            timestamp_for_day(0),
        )
    )
    return rows + rows[::5]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    roles = {
        "n": ("starch", "fibre", "stalk_cm", "d1", "plot_m2", "no column"),
        "x": ("rd1",),
    }
    roles["p"] = ("petal", "habit", "husk", "ripening", "notes", "harvest")
    write_tables(
        folder,
        vcf_lines=_vcf_lines(rng),
        marker_panel=[
            (f"c1_{pos}", pos % 7 * 10 - 5, "A", "G" if pos != 4 else "T")
            for pos in range(1, 8)
        ],
        phenotypes=_phenotypes(rng),
        trait_roles=[
            (trait, role) for role, traits in roles.items() for trait in traits
        ],
        trait_sheets=sheet_rows(),
        model_traits=[
            ("starch", None, 35.0, 45.0),
            ("fibre", [], 0.0, 1.0),
            ("d1", None, 4.0, 4.0),
            ("stalk_cm", None, 0.0, 1.0),
            ("harvest", None, NAN, 5.0),
            ("plot_m2", None, NAN, None),
            ("petal", ["no", "violet", None, "no"], 0.0, 1.0),
            ("habit", ["bush"], None, None),
            ("husk", ["unseen"], None, None),
            ("ripening", ["007", "other"], None, None),
            ("aroma", ["faint"], None, None),
        ],
        linear_models=_linear_models(rng),
        net_layers=_net_layers(rng),
        predict_requests=_requests(),
        test_outputs=_test_outputs(rng),
        epoch_history=_epoch_history(rng),
        log_lines=_log_lines(rng),
    )
