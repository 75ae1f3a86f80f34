"""DuckDB SQL equivalents of the linear model prediction jobs, using one row per model weight."""

from seedcast.plans.datasets_sql import top_markers_sql
from seedcast.plans.genotypes_sql import VCF_CTES
from seedcast.plans.traits_sql import OBSERVATION_CTES

_WEIGHT_CTES = """
weights AS (
    SELECT trait, output_idx, k // 42436 AS channel, k % 42436 AS cell, weight
    FROM (SELECT trait, output_idx, unnest(range(len(weights))) AS k, unnest(weights)::DOUBLE AS weight
          FROM linear_models)
    WHERE weight != 0 AND k < 3 * 42436
)"""


def _prediction_ctes(samples_table: str) -> str:
    """Build the CTEs for `outputs` per distinct `codes` value and `predictions` for the rows of `samples_table`.

    Channel c is 0 only for code 3 - c.
    """
    return f"""{VCF_CTES}, {_WEIGHT_CTES},
    genotypes AS (SELECT codes, row_number() OVER (ORDER BY codes) AS id FROM (SELECT DISTINCT codes FROM {samples_table})),
    cell_codes AS (
        SELECT id, cell, IF(codes = '', NULL, codes[cell % strlen(codes) + 1])::INT AS code
        FROM genotypes, (SELECT DISTINCT cell FROM weights)
    ),
    sums AS (
        SELECT id, trait, output_idx, sum(weight * coalesce(code != 3 - channel, false)::INT) AS total
        FROM cell_codes JOIN weights USING (cell) GROUP BY ALL
    ),
    outputs AS (
        SELECT id, trait, output_idx, bias::DOUBLE + coalesce(total, 0) AS raw_output
        FROM (SELECT id, trait, output_idx, bias FROM genotypes, linear_models)
        LEFT JOIN sums USING (id, trait, output_idx)
    ),
    tops AS (
        SELECT id, trait, bool_and(isfinite(raw_output)) AS all_finite,
               first(output_idx ORDER BY raw_output DESC, output_idx) AS top,
               max(raw_output) FILTER (output_idx = 0) AS scaled
        FROM outputs GROUP BY ALL
    ),
    decoded AS (
        SELECT id, trait, IF(all_finite AND top >= 0, level_names[top + 1], NULL) AS level_name,
               IF(len(level_names) > 0, NULL, scaled * (max_value - min_value) + min_value) AS unscaled
        FROM tops JOIN model_traits USING (trait)
    ),
    predictions AS (
        SELECT s.* EXCLUDE (codes), trait, level_name, IF(isfinite(unscaled), unscaled, NULL) AS amount
        FROM {samples_table} s JOIN genotypes USING (codes) JOIN decoded USING (id)
    )"""


_BY_FILE = _prediction_ctes("matrix")
_BY_ACCESSION = _prediction_ctes("cohort")

LINEAR_MODEL_OUTPUTS = f"""{_BY_FILE}
SELECT file_id, sample_ord, trait, output_idx, sample_id, raw_output
FROM matrix JOIN genotypes USING (codes) JOIN outputs USING (id)"""

PREDICT_TRAITS_RUN = f"""{_BY_FILE}
SELECT file_id, sample_ord, sample_id, max(amount) FILTER (trait = 'starch') AS starch,
       max(level_name) FILTER (trait = 'ripening') AS ripening, max(level_name) FILTER (trait = 'petal') AS petal,
       max(level_name) FILTER (trait = 'aroma') AS aroma
FROM samples LEFT JOIN predictions USING (file_id, sample_ord, sample_id) GROUP BY ALL"""

PREDICT_RESUME = f"{_BY_FILE} SELECT file_id, sample_ord, trait, sample_id, level_name, amount FROM predictions"

_SERVED_REQUEST_CTES = f"""{_BY_FILE},
asked AS (SELECT DISTINCT request_id, file_id, requested_at, unnest(traits) AS trait FROM predict_requests),
served AS (SELECT * FROM asked JOIN predictions USING (file_id, trait))"""

PREDICT_REQUESTS_RUN = f"""{_SERVED_REQUEST_CTES}
SELECT request_id, sample_ord, trait, file_id, sample_id, level_name, amount FROM served"""

PREDICTION_STORE_UPSERT = f"""{_SERVED_REQUEST_CTES}
SELECT sample_id, trait, request_id, file_id, level_name, amount,
       count(DISTINCT request_id) OVER (PARTITION BY sample_id, trait) AS n_requests
FROM served
QUALIFY row_number() OVER (PARTITION BY sample_id, trait ORDER BY requested_at DESC, request_id DESC, sample_ord)
        = 1"""

PREDICT_REQUEST_VALIDATION = f"""{VCF_CTES},
listed AS (
    SELECT request_id, trait, row_number() OVER (PARTITION BY request_id ORDER BY min(k)) - 1 AS trait_ord
    FROM (SELECT request_id, unnest(traits) AS trait, unnest(range(len(traits))) AS k FROM predict_requests)
    WHERE trait IS NOT NULL GROUP BY request_id, trait
)
SELECT request_id, coalesce(trait_ord, 0)::INT AS trait_ord, listed.trait,
       CASE WHEN len(level_names) > 0 THEN 'level' WHEN known.trait IS NOT NULL THEN 'range' END AS trait_kind,
       CASE WHEN listed.trait IS NULL THEN 'no_traits' WHEN n_lines IS NULL THEN 'no_file'
            WHEN n_samples IS NULL THEN 'bad_file' WHEN known.trait IS NULL THEN 'unknown_trait'
            WHEN listed.trait NOT IN (SELECT trait FROM linear_models) THEN 'no_model' ELSE 'ok' END AS status,
       coalesce(n_samples, 0) AS n_samples
FROM (SELECT DISTINCT request_id, file_id FROM predict_requests) LEFT JOIN listed USING (request_id)
LEFT JOIN file_times USING (file_id) LEFT JOIN valid_files USING (file_id)
LEFT JOIN model_traits known ON known.trait = listed.trait"""

PREDICT_COHORT = f"{_BY_ACCESSION} SELECT sample_id, trait, file_id, level_name, amount FROM predictions"

TOP_CANDIDATES = f"""{_BY_ACCESSION}
SELECT trait,
       (row_number() OVER (PARTITION BY trait ORDER BY round(amount, 6) DESC, sample_id))::INT AS candidate_rank,
       sample_id, file_id, amount
FROM predictions WHERE amount IS NOT NULL QUALIFY candidate_rank <= 100"""

QUANTITY_MODEL_VALIDATION = f"""{_BY_ACCESSION}, {OBSERVATION_CTES}
SELECT o.trait, count(*) AS n_pairs, avg(p.amount - o.amount) AS mean_error, avg(pow(p.amount - o.amount, 2)) AS mse,
       IF(min(p.amount) < max(p.amount) AND min(o.amount) < max(o.amount), corr(p.amount, o.amount), NULL) AS r
FROM observations o JOIN predictions p ON acid = sample_id AND o.trait = p.trait
WHERE trait_role = 'n' AND p.amount IS NOT NULL GROUP BY o.trait"""

QUALITY_MODEL_VALIDATION = f"""{_BY_ACCESSION}, {OBSERVATION_CTES},
pairs AS (
    SELECT o.trait, o.level_name AS truth, p.level_name AS guess
    FROM observations o JOIN predictions p ON acid = sample_id AND o.trait = p.trait
    WHERE trait_role = 'p' AND p.level_name IS NOT NULL
),
by_name AS (
    SELECT trait, name, count(*) AS n, count(*) FILTER (truth = name) AS n_true,
           count(*) FILTER (guess = name) AS n_guessed, count(*) FILTER (truth = name AND guess = name) AS hits
    FROM pairs JOIN (SELECT trait, truth AS name FROM pairs UNION SELECT trait, guess FROM pairs) USING (trait)
    GROUP BY ALL
)
SELECT trait, n AS n_pairs, count(*)::INT AS n_levels, sum(hits) / n AS acc,
       avg(IF(n_true = 0, 0, hits / n_true)) AS recall, avg(IF(n_guessed = 0, 0, hits / n_guessed)) AS prec,
       avg(2 * hits / (n_true + n_guessed)) AS f1_score
FROM by_name GROUP BY trait, n"""

MODEL_MARKER_IMPORTANCE = f"""{VCF_CTES}, {_WEIGHT_CTES},
effects AS (
    SELECT trait, output_idx, cell % (SELECT count(*) FROM panel) AS place, code,
           sum(weight * (code != 3 - channel)::INT) AS effect
    FROM weights, (SELECT unnest([1, 2, 3]) AS code) WHERE isfinite(weight) GROUP BY ALL
),
spreads AS (
    SELECT trait, output_idx, place, var_pop(effect) AS spread
    FROM effects JOIN cohort_calls USING (place, code) GROUP BY ALL
),
markers AS (
    SELECT trait, place, coalesce(sum(spread), 0) AS importance
    FROM (SELECT trait FROM linear_models EXCEPT SELECT trait FROM weights WHERE NOT isfinite(weight))
    JOIN (SELECT DISTINCT place FROM cohort_calls) ON true LEFT JOIN spreads USING (trait, place) GROUP BY ALL
) {top_markers_sql("importance", "importance")}"""
