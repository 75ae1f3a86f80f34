"""DuckDB SQL equivalents of the trait table jobs, limited to the trait columns listed below."""

from seedcast.plans.genotypes_sql import VCF_CTES

AMOUNT_COLUMNS = ("starch", "fibre", "stalk_cm", "d1", "harvest", "plot_m2")
TEXT_COLUMNS = ("acid", "petal", "habit", "husk", "ripening", "rd1", "notes")

_UNPIVOT_TRAITS_SQL = " UNION ALL ".join(
    [
        f"SELECT record_id, acid, '{name}', 'n', NULL::VARCHAR, {name} FROM phenotypes"
        for name in AMOUNT_COLUMNS
    ]
    + [
        f"SELECT record_id, acid, '{name}', 'p', {name}, NULL::DOUBLE FROM phenotypes"
        for name in TEXT_COLUMNS
    ]
)

OBSERVATION_CTES = f"""
trait_cells AS (
    SELECT * FROM ({_UNPIVOT_TRAITS_SQL}) cells(record_id, acid, trait, trait_role, level_name, amount)
    JOIN trait_roles USING (trait, trait_role)
),
observations AS (SELECT * FROM trait_cells WHERE level_name != '' OR isfinite(amount)),
levels AS (
    SELECT trait, (row_number() OVER (PARTITION BY trait ORDER BY min(record_id)) - 1)::INT AS level_idx,
           level_name, min(record_id) AS first_record_id, count(*) AS n_observed,
           (count(*) OVER (PARTITION BY trait))::INT AS n_levels
    FROM observations WHERE trait_role = 'p' GROUP BY trait, level_name
),
labelled AS (
    SELECT record_id, trait, acid, trait_role,
           coalesce(level_idx, (amount - min(amount) OVER w) / nullif(max(amount) OVER w - min(amount) OVER w, 0))
               AS label
    FROM observations LEFT JOIN levels USING (trait, level_name) WINDOW w AS (PARTITION BY trait)
),
fitting_roles AS (
    SELECT * FROM trait_roles
    WHERE trait_role = 'n' AND trait IN {AMOUNT_COLUMNS} OR trait_role = 'p' AND trait IN {TEXT_COLUMNS}
)"""

TRAIT_CONVERSION_RUN = f"WITH {OBSERVATION_CTES} SELECT * FROM labelled"

TRAIT_LEVELS = f"WITH {OBSERVATION_CTES} SELECT * FROM levels"

TRAIT_RANGES = f"""WITH {OBSERVATION_CTES}
SELECT trait, min(amount) AS min_value, max(amount) AS max_value, count(amount) AS n_observed,
       (SELECT count(*) FROM phenotypes) - count(amount) AS n_missing,
       coalesce(max(amount) > min(amount), false) AS scalable
FROM fitting_roles LEFT JOIN observations USING (trait, trait_role) WHERE trait_role = 'n' GROUP BY trait"""

DICTIONARY_DRIFT = f"""WITH {OBSERVATION_CTES}
SELECT trait, count(amount) AS n_observed,
       count(*) FILTER (NOT isnan(min_value) AND amount < min_value OR NOT isnan(max_value) AND amount > max_value)
           AS n_outside,
       NULL::INT AS n_new_levels, NULL::INT AS n_renumbered, NULL::INT AS n_unseen_levels
FROM fitting_roles JOIN model_traits USING (trait) LEFT JOIN observations USING (trait, trait_role)
WHERE trait_role = 'n' AND coalesce(len(level_names), 0) = 0 GROUP BY trait
UNION ALL
SELECT trait, coalesce(sum(n_observed), 0)::BIGINT, coalesce(sum(n_observed) FILTER (place IS NULL), 0)::BIGINT,
       (count(level_name) FILTER (place IS NULL))::INT, (count(*) FILTER (place != level_idx + 1))::INT,
       (len(list_distinct(level_names)) - count(level_name) FILTER (place IS NOT NULL))::INT
FROM (SELECT *, list_position(level_names, level_name) AS place
      FROM fitting_roles JOIN model_traits USING (trait) LEFT JOIN levels USING (trait)
      WHERE trait_role = 'p' AND len(level_names) > 0)
GROUP BY trait, level_names"""

UNMATCHED_SAMPLES = f"""{VCF_CTES}
SELECT acid AS sample_id, 'no_genotype' AS problem, count(*) AS n_sources
FROM phenotypes ANTI JOIN typings ON acid = typings.sample_id WHERE acid IS NOT NULL GROUP BY acid
UNION ALL
SELECT sample_id, 'no_phenotype', count(*) FROM typings ANTI JOIN phenotypes ON acid = sample_id GROUP BY sample_id"""

TRAIT_COVERAGE = f"""{VCF_CTES}, {OBSERVATION_CTES},
matched AS (
    SELECT *, count(*) OVER (PARTITION BY trait, level_name) AS n_alike
    FROM observations SEMI JOIN typings ON acid = sample_id
),
counted AS (
    SELECT trait, trait_role, (SELECT count(*) FROM observations o WHERE o.trait = r.trait) AS n_observed,
           count(record_id) AS n_matched, count(DISTINCT acid) AS n_accessions,
           IF(trait_role = 'p', count(DISTINCT level_name), NULL)::INT AS n_levels,
           IF(trait_role = 'p', count(*) FILTER (n_alike = 1), NULL)::INT AS n_single_levels,
           floor(0.7::DOUBLE * count(record_id)) AS t,
           (SELECT count(DISTINCT amount) FROM observations o WHERE o.trait = r.trait) AS n_amounts
    FROM fitting_roles r LEFT JOIN matched USING (trait, trait_role) GROUP BY r.trait, trait_role
)
SELECT * EXCLUDE (t, n_amounts),
       IF(trait_role = 'n', t >= 1 AND n_amounts > 1,
          n_levels >= 1 AND n_single_levels = 0 AND t >= n_levels AND n_matched - t >= n_levels) AS ready
FROM counted"""
