"""Parse training experiment logs and build the tables used to chart them.

A log's *body* excludes its first 16 and last 2 lines. A trait's *metric lines* are the body lines that mention it
before ` | `, as in `epoch 3 of d1 | train_loss:0.21,test_loss:0.25,r:0.61`. Each is one epoch, in line order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.numbers import finite, parse_number
from seedcast.operators.joins import Lookup
from seedcast.operators.ordering import top_per_group, with_position

LOG_KEYS = ("experiment_id", "folder", "file_name")
CURVE_KEYS = (*LOG_KEYS, "trait")

HEAD_LINES, TAIL_LINES = 16, 2
FULL_EPOCHS = 150
TRAIN_SIZES = (2000, 5000, 8000, 10000)

# Metrics that each folder's logs print after ` | `. Values are parsed by position, ignoring their labels.
QUALITY_FOLDER = "qualitative_trait"
QUANTITY_FOLDER = "quantitative_trait"
METRIC_NAMES = {
    QUALITY_FOLDER: ("train_loss", "test_loss", "acc", "recall", "f1_score", "prec"),
    QUANTITY_FOLDER: ("train_loss", "test_loss", "r"),
}
TEST_LOSS, MAIN_SCORE = "figures[1]", "figures[2]"

# Factors that pad a chart's axis below its minimum and above its maximum value.
LOSS_AXIS_LOW = 0.8
EVAL_AXIS_LOW = 0.7
AXIS_HIGH = 1.2
COMPARED_REGRESSION_LOSS_HIGH = 1.05
AXIS_TICKS = 6


def training_size() -> Column:
    """The number of samples that a `file_name` such as 5000_out.txt stands for, else null."""
    return F.regexp_extract("file_name", r"\A([0-9]{1,9})_out\.txt\z", 1).try_cast(
        "int"
    )


def outermost_lines(lines: DataFrame) -> DataFrame:
    """Return each log's first and last line numbers, with their rank (`place`) from the head or tail (`edge`).

    These determine the body bounds. Each task sends only its few lowest and highest numbers to the per-log window.
    """
    # Bitwise NOT reverses the sort order without overflow, so one ranking handles both head and tail.
    edge_expr = "stack(2, 'head', line_no, 'tail', ~line_no) AS (edge, inwards)"
    line_numbers = (
        lines.select(*LOG_KEYS, "line_no").distinct().selectExpr("*", edge_expr)
    )
    return top_per_group(
        line_numbers,
        [*LOG_KEYS, "edge"],
        [F.asc("inwards")],
        max(HEAD_LINES, TAIL_LINES),
        "place",
    )


def find_body_bounds(lines: DataFrame) -> DataFrame:
    """Return the exclusive line number bounds, `last_head` and `first_tail`, for each log that has a body."""
    bounds = (
        outermost_lines(lines)
        .groupBy(*LOG_KEYS)
        .agg(
            F.expr(
                f"max(line_no) FILTER (WHERE edge = 'head' AND place = {HEAD_LINES}) AS last_head"
            ),
            F.expr(
                f"max(line_no) FILTER (WHERE edge = 'tail' AND place = {TAIL_LINES}) AS first_tail"
            ),
        )
    )
    return bounds.filter("last_head < first_tail")


def parse_lines(
    lines: DataFrame, traits: Sequence[str], whole_words: bool = True
) -> DataFrame:
    """Parse metric values into `figures`, with one row per line and matched `trait`, even outside the log body.

    If `whole_words` is false, traits match by substring, so a line about rd1 also matches d1.
    """
    parts = F.split(F.expr("trim(TRAILING ' \t' FROM line)"), r" \| ", 3)
    prefix = F.expr("IF(size(parts) > 1, parts[0], NULL)")
    trait_names = F.lit(sorted(set(traits))).cast("array<string>")
    if whole_words:
        matched_traits = F.array_intersect(F.split(prefix, " "), trait_names)
    else:
        matched_traits = F.filter(trait_names, lambda trait: prefix.contains(trait))
    indices = range(len(METRIC_NAMES[QUALITY_FOLDER]))
    value_cols = {
        f"number_{i}": parse_number(F.get("pieces", i), "[^:]*+:", r"(?::|\z)")
        for i in indices
    }
    n_metrics = " ".join(
        f"WHEN '{folder}' THEN {len(names)}" for folder, names in METRIC_NAMES.items()
    )
    values = F.slice(
        F.array(*[finite(F.col(name)) for name in value_cols]),
        1,
        F.expr(f"CASE folder {n_metrics} END"),
    )
    return (
        lines.filter(
            F.col("folder").isin(*METRIC_NAMES) & F.col("line").contains(" | ")
        )
        .withColumn("parts", parts)
        .selectExpr("*", "split(get(parts, 1), ',') AS pieces")
        .withColumns(value_cols)
        .select(
            *LOG_KEYS,
            F.explode(matched_traits).alias("trait"),
            "line_no",
            values.alias("figures"),
        )
    )


def filter_body_lines(parsed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_lines` and keep the rows within the bounds from `find_body_bounds`."""
    body = (
        Lookup.of(bounds)
        .join_to(parsed.distinct(), LOG_KEYS)
        .filter("line_no > last_head AND line_no < first_tail")
    )
    return body.select(*CURVE_KEYS, "line_no", "figures")


def metric_lines(
    lines: DataFrame, traits: Sequence[str], whole_words: bool = True
) -> DataFrame:
    return filter_body_lines(
        parse_lines(lines, traits, whole_words), find_body_bounds(lines)
    )


def number_epochs(metrics: DataFrame) -> DataFrame:
    """Assign 1-based epoch numbers per log and trait in line order, ignoring the logged epoch numbers."""
    return with_position(metrics, CURVE_KEYS, "line_no").selectExpr(
        *CURVE_KEYS, "int(position + 1) AS epoch", "figures"
    )


def find_unparseable_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.filter("exists(figures, figure -> figure IS NULL)")


def curve_table(metrics: DataFrame, folder: str) -> DataFrame:
    """Return a folder's training curves with one row per epoch and one column per metric."""
    metric_cols = [
        f"figures[{i}] AS {name}" for i, name in enumerate(METRIC_NAMES[folder])
    ]
    epochs = number_epochs(metrics.filter(F.col("folder") == folder))
    return epochs.selectExpr(
        "experiment_id", "file_name", "trait", "epoch", *metric_cols
    )


def log_name(size: int) -> str:
    return f"{size}_out.txt"


def _filter_by_train_sizes(
    metrics: DataFrame, folder: str, sizes: Sequence[int]
) -> DataFrame:
    return metrics.filter(
        (F.col("folder") == folder) & F.col("file_name").isin(*map(log_name, sizes))
    )


def _unpivot_test_metrics(folder: str) -> str:
    pairs = [
        f"'{name}', figures[{i}]"
        for i, name in enumerate(METRIC_NAMES[folder])
        if name != "train_loss"
    ]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric, figure)"


def compute_axis_ranges(
    metrics: DataFrame, folder: str, sizes: Sequence[int] = TRAIN_SIZES
) -> DataFrame:
    """Compute the range and padded axis maximum of each chart comparing a test metric across training sizes."""
    loss_padding = (
        COMPARED_REGRESSION_LOSS_HIGH if folder == QUANTITY_FOLDER else AXIS_HIGH
    )
    points = _filter_by_train_sizes(metrics, folder, sizes).selectExpr(
        "*", _unpivot_test_metrics(folder)
    )
    return points.groupBy("experiment_id", "folder", "trait", "metric").agg(
        F.expr("min(figure) AS min_figure"),
        F.expr("max(figure) AS max_figure"),
        F.expr(
            f"max(figure) * IF(metric = 'test_loss', {loss_padding}D, {AXIS_HIGH}D) AS axis_top"
        ),
    )


def compare_train_sizes(
    metrics: DataFrame, folder: str, sizes: Sequence[int] = TRAIN_SIZES
) -> DataFrame:
    """Pivot each epoch's test metrics to one column per training size and add their shared axis maximum."""
    pivot_exprs = [
        F.expr(f"max(IF(file_name = '{log_name(size)}', figure, NULL)) AS n{size}")
        for size in sizes
    ]
    points = number_epochs(_filter_by_train_sizes(metrics, folder, sizes)).selectExpr(
        "*", _unpivot_test_metrics(folder)
    )
    pivoted = points.groupBy("experiment_id", "trait", "epoch", "metric").agg(
        *pivot_exprs
    )
    axis_ranges = Lookup.of(compute_axis_ranges(metrics, folder, sizes))
    return axis_ranges.join_to(pivoted, ["experiment_id", "trait", "metric"]).select(
        *pivoted.columns, "axis_top"
    )


def find_incomplete_experiments(
    lines: DataFrame, metrics: DataFrame, sizes: Sequence[int] = TRAIN_SIZES
) -> DataFrame:
    """For each experiment in `lines`, find traits with missing or unequal-length curves across training sizes.

    An experiment with no curves at all (logs renamed or run failed early) gets a row with a null trait.
    """
    epoch_counts = [
        F.expr(f"count_if(file_name = '{log_name(size)}')") for size in sizes
    ]
    curves = metrics.groupBy("experiment_id", "folder", "trait").agg(
        F.array(*epoch_counts).alias("n_epochs")
    )
    experiments = (
        lines.select("experiment_id", "folder")
        .distinct()
        .join(curves, ["experiment_id", "folder"], "left")
    )
    problem = """CASE WHEN array_min(n_epochs) = 0 THEN 'missing_size'
                      WHEN array_min(n_epochs) < array_max(n_epochs) THEN 'unequal_lengths' END AS problem"""
    zero_filled = experiments.withColumn(
        "n_epochs", F.expr(f"coalesce(n_epochs, array_repeat(0L, {len(sizes)}))")
    )
    return zero_filled.selectExpr("*", problem).filter("problem IS NOT NULL")


def _with_ticks(
    axes: DataFrame, chart_keys: Sequence[str], min_col: str, max_col: str
) -> DataFrame:
    """Explode each chart into evenly spaced ticks in [`min_col`, `max_col`), rounded to two decimals."""
    tick_no = f"explode(sequence(0, {AXIS_TICKS - 1})) AS tick_no"
    tick = f"rint(({min_col} + tick_no * (({max_col} - {min_col}) / {AXIS_TICKS})) * 100) / 100 AS tick"
    valid_axes = axes.filter(f"{max_col} > {min_col}")
    return valid_axes.selectExpr(
        *chart_keys, tick_no, *axes.drop(*chart_keys).columns
    ).selectExpr("*", tick)


def comparison_ticks(
    metrics: DataFrame, sizes: Sequence[int] = TRAIN_SIZES
) -> DataFrame:
    """Add ticks to the `compute_axis_ranges` output for both folders. Charts with constant values are omitted."""
    axes = compute_axis_ranges(metrics, QUALITY_FOLDER, sizes).union(
        compute_axis_ranges(metrics, QUANTITY_FOLDER, sizes)
    )
    return _with_ticks(
        axes, ["experiment_id", "folder", "trait", "metric"], "min_figure", "max_figure"
    )


def axis_ticks(metrics: DataFrame) -> DataFrame:
    """Compute padded ranges and evenly spaced ticks (to two decimals) for each curve's loss and score charts."""
    scores = f"IF(folder = '{QUALITY_FOLDER}', slice(figures, 3, 4), NULL)"
    charts = f"stack(2, 'loss', {LOSS_AXIS_LOW}D, slice(figures, 1, 2), 'eval', {EVAL_AXIS_LOW}D, {scores})"
    axes = (
        metrics.selectExpr(*CURVE_KEYS, f"{charts} AS (chart, padding, shown)")
        .groupBy(*CURVE_KEYS, "chart")
        .agg(
            F.expr("min(array_min(shown) * padding) AS axis_low"),
            F.expr(f"max(array_max(shown)) * {AXIS_HIGH}D AS axis_high"),
        )
    )
    return _with_ticks(axes, [*CURVE_KEYS, "chart"], "axis_low", "axis_high")


def training_size_gains(metrics: DataFrame) -> DataFrame:
    """Compute each training size's mean best score across experiments and its gain over the next smaller size."""
    logs = (
        metrics.groupBy(*CURVE_KEYS)
        .agg(F.expr(f"max({MAIN_SCORE}) AS best"))
        .withColumn("n_samples", training_size())
    )
    scores_by_size = (
        logs.filter("best IS NOT NULL AND n_samples IS NOT NULL")
        .groupBy("folder", "trait", "n_samples")
        .agg(
            F.expr("count(*) AS n_logs"),
            F.expr("avg(best) AS mean_best"),
            F.expr("max(best) AS max_best"),
        )
    )
    gain = "mean_best - lag(mean_best) OVER (PARTITION BY folder, trait ORDER BY n_samples) AS gain"
    return scores_by_size.selectExpr("*", gain)


def check_log_completeness(
    lines: DataFrame, metrics: DataFrame, n_epochs: int = FULL_EPOCHS
) -> DataFrame:
    """Report whether all curves in each log have exactly `n_epochs` parseable epochs. Expects deduplicated `lines`."""
    errors = (
        find_unparseable_metrics(metrics)
        .groupBy(*LOG_KEYS)
        .agg(F.expr("count(DISTINCT line_no) AS n_unreadable"))
    )
    logs = (
        lines.groupBy(*LOG_KEYS)
        .agg(F.expr("count(*) AS n_lines"))
        .join(errors, list(LOG_KEYS), "left")
    )
    epoch_counts = metrics.groupBy(*CURVE_KEYS).agg(F.expr("int(count(*)) AS n"))
    curve_stats = epoch_counts.groupBy(*LOG_KEYS).agg(
        F.expr("int(count(*)) AS n_traits"),
        F.expr("min(n) AS min_epochs"),
        F.expr("max(n) AS max_epochs"),
    )
    is_complete = f"(min_epochs = {n_epochs} AND max_epochs = {n_epochs} AND n_unreadable = 0) IS TRUE AS complete"
    report = logs.join(curve_stats, list(LOG_KEYS), "left").fillna(
        0, ["n_traits", "n_unreadable"]
    )
    report_cols = (
        "n_samples",
        "n_lines",
        "n_traits",
        "min_epochs",
        "max_epochs",
        "n_unreadable",
        is_complete,
    )
    return report.withColumn("n_samples", training_size()).selectExpr(
        *LOG_KEYS, *report_cols
    )


def summarize_training_progress(metrics: DataFrame) -> DataFrame:
    """Return each curve's epoch count, latest test loss, best score and the first epoch with that score."""
    curves = number_epochs(metrics).groupBy(*CURVE_KEYS)
    summary = curves.agg(
        F.expr("max(epoch) AS n_epochs"),
        F.expr(f"max_by({TEST_LOSS}, epoch) AS last_test_loss"),
        F.expr(
            f"max(IF({MAIN_SCORE} IS NULL, NULL, struct({MAIN_SCORE} AS score, -epoch AS earliness))) AS best"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (best)", "best.score AS best_score", "-best.earliness AS best_epoch"
    )
