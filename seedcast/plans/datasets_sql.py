"""DuckDB SQL reference queries for the parts of the dataset jobs that do not depend on random sampling."""

from seedcast.plans.genotypes_sql import TENSOR_MD5, VCF_CTES
from seedcast.plans.traits_sql import OBSERVATION_CTES

DATASET_ROWS = f"""{VCF_CTES}, {OBSERVATION_CTES},
kept AS (
    SELECT trait, trait_role, record_id, acid, label, codes, IF(trait_role = 'p', label, 0) AS stratum
    FROM labelled JOIN cohort ON acid = sample_id WHERE label IS NOT NULL
    QUALIFY trait_role = 'n' OR count(*) OVER (PARTITION BY trait, label) > 1
),
strata AS (
    SELECT trait, stratum, count(*) AS c, sum(count(*)) OVER (PARTITION BY trait) AS n,
           floor(0.7::DOUBLE * n)::BIGINT AS t
    FROM kept GROUP BY trait, stratum
),
places AS (
    SELECT trait, stratum,
           c * t // n + (row_number() OVER (PARTITION BY trait ORDER BY c * t % n DESC, stratum)
                         <= t - sum(c * t // n) OVER (PARTITION BY trait))::INT AS n_train
    FROM strata
)
SELECT trait, trait_role, record_id, acid, label, codes, tensor_md5, n_train::BIGINT AS n_train
FROM kept JOIN places USING (trait, stratum)
JOIN (SELECT sample_id AS acid, {TENSOR_MD5} AS tensor_md5 FROM cohort) USING (acid)"""

_OBSERVATION_CALL_CTES = f"{VCF_CTES}, {OBSERVATION_CTES}, pairs AS (SELECT * FROM observations JOIN cohort_calls ON acid = sample_id)"


def top_markers_sql(score_expr: str, metric_columns: str) -> str:
    """Build a query that selects the top 5% of `markers` rows per trait, ranked by `score_expr`."""
    return f"""
    SELECT trait, snp_id,
           (row_number() OVER (PARTITION BY trait ORDER BY round({score_expr}, 9) DESC, place))::INT AS marker_rank,
           {metric_columns}
    FROM markers JOIN panel USING (place) QUALIFY marker_rank <= ceil(count(*) OVER (PARTITION BY trait) / 20)"""


MARKER_SCAN_QUANTITY = f"""{_OBSERVATION_CALL_CTES},
markers AS (
    SELECT trait, place, count(*) AS n_rows, corr(amount, code) AS r, regr_slope(amount, code) AS slope
    FROM pairs WHERE trait_role = 'n' GROUP BY ALL HAVING min(code) < max(code) AND min(amount) < max(amount)
) {top_markers_sql("abs(r)", "n_rows, r, slope")}"""

MARKER_SCAN_QUALITY = f"""{_OBSERVATION_CALL_CTES},
seen AS (SELECT trait, place, code, level_name, count(*) AS n FROM pairs WHERE trait_role = 'p' GROUP BY ALL),
by_code AS (SELECT trait, place, code, sum(n) AS n_code FROM seen GROUP BY ALL),
by_level AS (SELECT trait, place, level_name, sum(n) AS n_level FROM seen GROUP BY ALL),
by_marker AS (SELECT trait, place, sum(n)::BIGINT AS n_rows FROM seen GROUP BY ALL),
markers AS (
    SELECT trait, place, n_rows,
           sum(pow(coalesce(n, 0) - n_code * n_level / n_rows, 2) / (n_code * n_level / n_rows)) AS chi_square
    FROM by_code JOIN by_level USING (trait, place) JOIN by_marker USING (trait, place)
    LEFT JOIN seen USING (trait, place, code, level_name)
    GROUP BY trait, place, n_rows HAVING count(DISTINCT code) > 1 AND count(DISTINCT level_name) > 1
) {top_markers_sql("chi_square / n_rows", "n_rows, chi_square")}"""
