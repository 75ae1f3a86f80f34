"""DuckDB SQL implementations of the training log jobs."""

LOG_CTES = r"""
WITH numbered AS (
    SELECT experiment_id, folder, file_name, line_no, rtrim(line, ' ' || chr(9)) AS text,
           row_number() OVER (PARTITION BY experiment_id, folder, file_name ORDER BY line_no) AS place,
           count(*) OVER (PARTITION BY experiment_id, folder, file_name) AS n_lines,
           try_cast(regexp_extract(file_name, '^([0-9]{1,9})_out\.txt$', 1) AS INT) AS n_samples
    FROM (SELECT DISTINCT * FROM log_lines) WHERE folder IN ('qualitative_trait', 'quantitative_trait')
),
metric_lines AS (
    SELECT numbered.*, trait,
           (row_number() OVER (PARTITION BY experiment_id, folder, file_name, trait ORDER BY line_no))::INT AS epoch,
           [IF(regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(piece AS DOUBLE)), try_cast(piece AS DOUBLE), NULL)
            FOR piece IN [string_split(string_split(string_split(text, ' | ')[2], ',')[i], ':')[2]
                          FOR i IN range(1, IF(folder = 'qualitative_trait', 7, 4))]] AS f
    FROM numbered JOIN trait_roles ON list_contains(string_split(split_part(text, ' | ', 1), ' '), trait)
    WHERE place > 16 AND place <= n_lines - 2 AND contains(text, ' | ') AND trait_role IN ('n', 'p')
)"""

LOG_QUALITY_REPORT = f"""{LOG_CTES}
SELECT experiment_id, file_name, trait, epoch, f[1] AS train_loss, f[2] AS test_loss, f[3] AS acc, f[4] AS recall,
       f[5] AS f1_score, f[6] AS prec
FROM metric_lines WHERE folder = 'qualitative_trait'"""

LOG_QUANTITY_REPORT = f"""{LOG_CTES}
SELECT experiment_id, file_name, trait, epoch, f[1] AS train_loss, f[2] AS test_loss, f[3] AS r
FROM metric_lines WHERE folder = 'quantitative_trait'"""


def _comparison_sql(folder: str, metrics_sql: str) -> str:
    sizes = (2000, 5000, 8000, 10000)
    return f"""{LOG_CTES}
    SELECT experiment_id, trait, epoch, metric,
           {", ".join(f"max(f[i]) FILTER (file_name = '{size}_out.txt') AS n{size}" for size in sizes)},
           max(max(f[i])) OVER (PARTITION BY experiment_id, trait, metric) * padding::DOUBLE AS axis_top
    FROM metric_lines, (VALUES {metrics_sql}) metrics(metric, i, padding)
    WHERE folder = '{folder}' AND file_name IN {tuple(f"{size}_out.txt" for size in sizes)}
    GROUP BY experiment_id, trait, epoch, metric, padding"""


LOG_QUALITY_COMPARE = _comparison_sql(
    "qualitative_trait",
    "('test_loss', 2, 1.2), ('acc', 3, 1.2), ('recall', 4, 1.2), ('f1_score', 5, 1.2), ('prec', 6, 1.2)",
)

LOG_QUANTITY_COMPARE = _comparison_sql(
    "quantitative_trait", "('test_loss', 2, 1.05), ('r', 3, 1.2)"
)

LOG_FOLDER_VALIDATION = f"""{LOG_CTES},
lengths AS (SELECT experiment_id, folder, file_name, trait, max(epoch) AS n FROM metric_lines GROUP BY ALL),
faults AS (
    SELECT experiment_id, folder, file_name, count(DISTINCT line_no) AS n_faults
    FROM metric_lines WHERE list_count(f) < len(f) GROUP BY ALL
)
SELECT experiment_id, folder, file_name, n_samples, n_lines, count(n)::INT AS n_traits, min(n) AS min_epochs,
       max(n) AS max_epochs, coalesce(max(n_faults), 0) AS n_unreadable,
       coalesce(min(n) = 150 AND max(n) = 150 AND max(n_faults) IS NULL, false) AS complete
FROM numbered LEFT JOIN lengths USING (experiment_id, folder, file_name)
LEFT JOIN faults USING (experiment_id, folder, file_name) WHERE place = 1 GROUP BY ALL"""

LOG_AXIS_TICKS = f"""{LOG_CTES},
axes AS (
    SELECT experiment_id, folder, file_name, trait, IF(i <= 2, 'loss', 'eval') AS chart,
           min(f[i]) * IF(chart = 'loss', 0.8, 0.7)::DOUBLE AS axis_low, max(f[i]) * 1.2::DOUBLE AS axis_high
    FROM metric_lines, range(1, 7) places(i) WHERE i <= 2 OR folder = 'qualitative_trait' GROUP BY 1, 2, 3, 4, 5
),
ticks AS (
    SELECT *, (axis_low + tick_no * ((axis_high - axis_low) / 6)) * 100 AS x
    FROM axes, range(6) numbers(tick_no) WHERE axis_high > axis_low
)
SELECT experiment_id, folder, file_name, trait, chart, tick_no::INT AS tick_no, axis_low, axis_high,
       IF(x - floor(x) = 0.5, 2 * round(x / 2), round(x)) / 100 AS tick
FROM ticks"""

LOG_COMPARE_TICKS = f"""{LOG_CTES},
charts AS (
    SELECT experiment_id, folder, trait,
           IF(folder = 'qualitative_trait', ['test_loss', 'acc', 'recall', 'f1_score', 'prec'], ['test_loss', 'r'])[i]
           AS metric, min(f[i + 1]) AS min_figure, max(f[i + 1]) AS max_figure
    FROM metric_lines, range(1, 6) places(i)
    WHERE file_name IN ('2000_out.txt', '5000_out.txt', '8000_out.txt', '10000_out.txt') GROUP BY ALL
),
ticks AS (
    SELECT *, (min_figure + tick_no * ((max_figure - min_figure) / 6)) * 100 AS x
    FROM charts, range(6) numbers(tick_no) WHERE max_figure > min_figure
)
SELECT experiment_id, folder, trait, metric, tick_no::INT AS tick_no, min_figure, max_figure,
       max_figure * IF(folder = 'quantitative_trait' AND metric = 'test_loss', 1.05, 1.2)::DOUBLE AS axis_top,
       IF(x - floor(x) = 0.5, 2 * round(x / 2), round(x)) / 100 AS tick
FROM ticks"""

TRAINING_SIZE_GAIN = f"""{LOG_CTES}
SELECT folder, trait, n_samples, count(*) AS n_logs, avg(best) AS mean_best, max(best) AS max_best,
       avg(best) - lag(avg(best)) OVER (PARTITION BY folder, trait ORDER BY n_samples) AS gain
FROM (SELECT experiment_id, folder, file_name, trait, n_samples, max(f[3]) AS best FROM metric_lines GROUP BY ALL)
WHERE best IS NOT NULL AND n_samples IS NOT NULL GROUP BY folder, trait, n_samples"""
