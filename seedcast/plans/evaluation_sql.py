"""DuckDB SQL implementations of the evaluation jobs."""

OUTPUT_CTES = """
WITH usable AS (
    SELECT * REPLACE (outputs::DOUBLE[] AS outputs), coalesce(len(level_names), 0) AS k
    FROM (SELECT DISTINCT * FROM test_outputs) JOIN model_traits USING (trait)
    WHERE isfinite(truth) AND len(outputs) = greatest(k, 1)
      AND len(list_filter(outputs, lambda x: isfinite(x))) = len(outputs)
      AND (k = 0 OR truth = floor(truth) AND truth BETWEEN 0 AND k - 1)
),
regression AS (
    SELECT *, outputs[1] AS guess, guess - truth AS d, IF(abs(d) < 1, d * d / 2, abs(d) - 0.5) AS loss,
           count(*) OVER (PARTITION BY run_id, trait, epoch, batch_no) AS batch_size
    FROM usable WHERE k = 0
),
regression_epochs AS (
    SELECT run_id, trait, epoch, count(*) AS n_rows, count(DISTINCT batch_no) AS n_batches, avg(loss) AS row_loss,
           sum(loss / batch_size) / n_batches AS batch_loss, avg(d * d) AS row_mse,
           sum(d * d / batch_size) / n_batches AS batch_mse,
           IF(min(guess) < max(guess) AND min(truth) < max(truth), corr(guess, truth), NULL) AS r
    FROM regression GROUP BY run_id, trait, epoch
),
classified AS (
    SELECT *, list_position(outputs, top) - 1 AS guess,
           ln(list_sum(list_transform(outputs, lambda x: exp(x - top)))) + (top - outputs[truth::INT + 1]) AS loss,
           count(*) OVER (PARTITION BY run_id, trait, epoch, batch_no) AS batch_size
    FROM (SELECT *, list_max(outputs) AS top FROM usable WHERE k > 0)
),
entropies AS (
    SELECT run_id, trait, epoch, count(*) AS n_rows, count(DISTINCT batch_no) AS n_batches, avg(loss) AS row_loss,
           sum(loss / batch_size) / n_batches AS batch_loss
    FROM classified GROUP BY run_id, trait, epoch
),
level_rows AS (SELECT *, unnest(range(k))::INT AS level_idx FROM classified),
prefixes AS (
    SELECT run_id, trait, epoch, upto, level_idx, level_names[level_idx + 1] AS level_name,
           count(*) FILTER (truth = level_idx) AS n_true, count(*) FILTER (guess = level_idx) AS n_predicted,
           count(*) FILTER (truth = level_idx AND guess = level_idx) AS n_hits,
           IF(n_true = 0, 0, n_hits / n_true) AS recall, IF(n_predicted = 0, 0, n_hits / n_predicted) AS prec,
           2 * n_hits / (n_true + n_predicted) AS f1_score
    FROM level_rows JOIN (SELECT DISTINCT run_id, trait, epoch, batch_no AS upto FROM classified)
         USING (run_id, trait, epoch)
    WHERE batch_no <= upto GROUP BY 1, 2, 3, 4, 5, 6 HAVING n_true + n_predicted > 0
),
prefix_scores AS (
    SELECT run_id, trait, epoch, upto, sum(n_true)::BIGINT AS n_rows, count(*)::INT AS n_labels,
           sum(n_hits) / sum(n_true) AS acc, avg(recall) AS recall, avg(prec) AS prec, avg(f1_score) AS f1_score
    FROM prefixes GROUP BY ALL
),
final_scores AS (
    SELECT * EXCLUDE (upto) FROM prefix_scores QUALIFY upto = max(upto) OVER (PARTITION BY run_id, trait, epoch)
),
cells AS (
    SELECT run_id, trait, epoch, (cell // k)::INT AS truth_idx, (cell % k)::INT AS pred_idx,
           count(*) FILTER (truth * k + guess = cell) AS n_rows
    FROM (SELECT run_id, trait, epoch, k, truth, guess, unnest(range(k * k)) AS cell FROM classified) GROUP BY ALL
)"""

DECODE_TEST_OUTPUTS = f"""{OUTPUT_CTES}
SELECT run_id, trait, epoch, batch_no, slot, acid, level_names[truth::INT + 1] AS true_level,
       level_names[guess + 1] AS predicted_level, NULL::DOUBLE AS true_amount, NULL::DOUBLE AS predicted_amount
FROM classified
UNION ALL
SELECT run_id, trait, epoch, batch_no, slot, acid, NULL, NULL, truth * span + min_value, guess * span + min_value
FROM (SELECT *, IF(isfinite(min_value) AND isfinite(max_value), max_value - min_value, NULL) AS span
      FROM regression)"""

EPOCH_REGRESSION_METRICS = f"{OUTPUT_CTES} SELECT * FROM regression_epochs"

EPOCH_CROSS_ENTROPY = f"{OUTPUT_CTES} SELECT * FROM entropies"

EPOCH_MACRO_METRICS = f"{OUTPUT_CTES} SELECT *, (acc + recall + prec + f1_score) / 4 AS score FROM final_scores"

EPOCH_PREFIX_METRICS = f"""{OUTPUT_CTES}
SELECT run_id, trait, epoch, count(*) AS n_batches, avg(acc) AS acc, avg(recall) AS recall, avg(prec) AS prec,
       avg(f1_score) AS f1_score
FROM prefix_scores GROUP BY ALL"""

LEVEL_REPORT = f"""{OUTPUT_CTES}
SELECT * EXCLUDE (upto) FROM prefixes QUALIFY upto = max(upto) OVER (PARTITION BY run_id, trait, epoch)"""

CONFUSION_MATRIX = f"""{OUTPUT_CTES}
SELECT * EXCLUDE (p), IF(p > 0, p || '%', NULL) AS percent_text, IF(p > 0, row_share > 0.7::DOUBLE, NULL) AS dark
FROM (SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY run_id, trait, epoch, truth_idx), 0) AS row_share,
             floor(row_share * 100 + 0.5)::INT AS p FROM cells)"""

EVALUATE_QUANTITY_RUNS = f"""{OUTPUT_CTES}
SELECT run_id, trait, (count(*) OVER (PARTITION BY run_id, trait))::INT AS n_epochs, epoch AS best_epoch, n_rows,
       batch_loss AS test_loss, batch_mse AS mse, r
FROM regression_epochs
QUALIFY row_number() OVER (PARTITION BY run_id, trait ORDER BY round(r, 9) DESC NULLS LAST, epoch) = 1"""

EVALUATE_QUALITY_RUNS = f"""{OUTPUT_CTES}
SELECT run_id, trait, epoch AS best_epoch, n_rows, batch_loss AS test_loss, acc, recall, prec, f1_score, confusion
FROM final_scores JOIN entropies USING (run_id, trait, epoch, n_rows)
JOIN (SELECT run_id, trait, epoch, list(n_rows ORDER BY truth_idx, pred_idx) AS confusion FROM cells GROUP BY ALL)
     USING (run_id, trait, epoch)
QUALIFY row_number() OVER (PARTITION BY run_id, trait ORDER BY round(acc + recall + prec + f1_score, 9) DESC, epoch)
        = 1"""

_METRIC_COLUMNS = (
    "train_loss",
    "test_loss",
    "mse",
    "r",
    "acc",
    "recall",
    "prec",
    "f1_score",
)

HISTORY_CTES = f"""
WITH epochs AS (
    SELECT DISTINCT run_id, trait, trait_role, epoch,
           {", ".join(f"IF(isfinite({metric}), {metric}, NULL) AS {metric}" for metric in _METRIC_COLUMNS)}
    FROM epoch_history JOIN trait_roles USING (trait) WHERE trait_role IN ('n', 'p')
),
scored AS (SELECT *, IF(trait_role = 'n', r, (acc + recall + prec + f1_score) / 4) AS score FROM epochs),
saves AS (
    SELECT run_id, trait, epoch, score, greatest(0, max(score) OVER earlier) AS best_before,
           coalesce(IF(trait_role = 'n', score >= best_before, score > best_before), false) AS saved
    FROM scored
    WINDOW earlier AS (PARTITION BY run_id, trait ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
flags AS (
    SELECT *, saved AND epoch = max(epoch) FILTER (saved) OVER (PARTITION BY run_id, trait) AS kept FROM saves
)"""

BEST_EPOCH_REPORT = f"""{HISTORY_CTES}
SELECT run_id, trait, trait_role, (count(*) OVER (PARTITION BY run_id, trait))::INT AS n_epochs,
       epoch AS best_epoch, IF(trait_role = 'n', r, acc + prec + recall + f1_score) AS score, {", ".join(_METRIC_COLUMNS)}
FROM epochs
QUALIFY row_number() OVER (PARTITION BY run_id, trait ORDER BY score DESC NULLS LAST, epoch) = 1
        AND score IS NOT NULL"""

CHECKPOINT_FLAGS = f"{HISTORY_CTES} SELECT * FROM flags"

EPOCH_CURVES = f"""{HISTORY_CTES}
SELECT run_id, trait, epoch, series,
       CASE WHEN series LIKE '%loss' THEN 'loss' WHEN series IN ('mse', 'r') THEN series ELSE 'eval' END AS chart,
       figure
FROM epochs UNPIVOT (figure FOR series IN ({", ".join(_METRIC_COLUMNS)}))
WHERE chart = 'loss' OR (chart = 'eval') = (trait_role = 'p')"""

BEST_RUNS_PER_TRAIT = f"""{HISTORY_CTES}
SELECT trait, (row_number() OVER (PARTITION BY trait ORDER BY max(score) DESC, run_id))::INT AS run_rank, run_id,
       first(epoch ORDER BY score DESC, epoch) AS best_epoch, max(score) AS best_score,
       count(*) OVER (PARTITION BY trait) AS n_runs
FROM scored WHERE score IS NOT NULL GROUP BY trait, run_id QUALIFY run_rank <= 10"""
