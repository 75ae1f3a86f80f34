"""DuckDB SQL queries for the final state of each streaming job after all input is processed."""

from seedcast.plans.evaluation_sql import HISTORY_CTES, OUTPUT_CTES
from seedcast.plans.genotypes_sql import CODE_COUNTS, VCF_CTES
from seedcast.plans.logs_sql import LOG_CTES
from seedcast.plans.prediction_sql import PREDICT_REQUESTS_RUN
from seedcast.plans.traits_sql import OBSERVATION_CTES

STREAM_VCF_INGEST = f"""{VCF_CTES}
SELECT file_id, n_samples, n_variants, (SELECT count(*) FROM rejected r WHERE r.file_id = f.file_id) AS n_rejected,
       {CODE_COUNTS}
FROM valid_files f LEFT JOIN calls USING (file_id) GROUP BY f.file_id, n_samples, n_variants"""

STREAM_PREDICT_REQUESTS = PREDICT_REQUESTS_RUN

STREAM_TRAIT_DICTIONARIES = f"""WITH {OBSERVATION_CTES}
SELECT trait, trait_role, count(*) AS n_observed,
       (SELECT list(level_name ORDER BY level_idx) FROM levels l WHERE l.trait = o.trait) AS level_names,
       min(amount) AS min_value, max(amount) AS max_value
FROM observations o GROUP BY trait, trait_role"""

STREAM_EPOCH_METRICS = f"""{OUTPUT_CTES}
SELECT run_id, trait, epoch, n_rows, row_mse AS mse, r, NULL::DOUBLE AS acc FROM regression_epochs
UNION ALL SELECT run_id, trait, epoch, n_rows, NULL, NULL, acc FROM final_scores"""

STREAM_BEST_CHECKPOINT = f"""{HISTORY_CTES}
SELECT run_id, trait, count(*)::INT AS n_epochs, max(epoch) FILTER (kept) AS best_epoch,
       max(score) FILTER (kept) AS best_score
FROM flags GROUP BY ALL"""

STREAM_LOG_PROGRESS = f"""{LOG_CTES}
SELECT experiment_id, folder, file_name, trait, count(*)::INT AS n_epochs,
       last(f[2] ORDER BY epoch) AS last_test_loss, max(f[3]) AS best_score,
       first(epoch ORDER BY f[3] DESC, epoch) FILTER (f[3] IS NOT NULL) AS best_epoch
FROM metric_lines GROUP BY ALL"""
