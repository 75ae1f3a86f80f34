"""DuckDB SQL implementations of the genotype jobs, using one row per call for clarity rather than speed."""

VCF_CTES = """
WITH vcf_fields AS (SELECT *, string_split(line, chr(9)) AS fields FROM vcf_lines),
file_times AS (SELECT file_id, max(received_at) AS file_time, count(*) AS n_lines FROM vcf_lines GROUP BY ALL),
headers AS (
    SELECT file_id, line_no AS header_no, fields AS names, fields[1] = '#CHROM' AND len(fields) >= 10 AS valid
    FROM vcf_fields WHERE line != '' AND NOT starts_with(line, '##')
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
),
header_names AS (
    SELECT file_id, unnest(range(len(names) - 9))::INT AS sample_ord, unnest(names[10:]) AS sample_name
    FROM headers WHERE valid
),
samples AS (
    SELECT * EXCLUDE (k), sample_name || IF(k = 0, '', '.' || k) AS sample_id
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sample_name ORDER BY sample_ord) - 1 AS k
          FROM header_names)
),
variants AS (
    SELECT file_id, line_no, fields, nullif(fields[1], '') || '_' || nullif(fields[2], '') AS snp_id,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS variant_ord
    FROM vcf_fields JOIN headers USING (file_id) WHERE valid AND line_no > header_no AND len(fields) = len(names)
),
valid_files AS (
    SELECT file_id, file_time, (len(names) - 9)::INT AS n_samples,
           (SELECT count(*) FROM variants v WHERE v.file_id = h.file_id) AS n_variants
    FROM headers h JOIN file_times USING (file_id) WHERE valid
),
calls AS (
    SELECT *, raw = '' OR starts_with(raw, '.') AS missing,
           CASE WHEN left(raw, 3) IN ('1/1', '1|1') THEN 1 WHEN left(raw, 3) IN ('0/1', '0|1') THEN 2 ELSE 3
           END AS code
    FROM (SELECT file_id, variant_ord, snp_id, fields[1] AS chrom,
                 unnest(range(len(fields) - 9))::INT AS sample_ord, unnest(fields[10:]) AS raw FROM variants)
),
rejected AS (
    SELECT file_id, line_no,
           CASE WHEN NOT valid THEN 'bad_header' WHEN len(fields) < len(names) THEN 'too_few_fields'
                ELSE 'too_many_fields' END AS reason,
           len(fields)::INT AS n_fields, IF(valid, len(names), NULL)::INT AS n_expected, line
    FROM vcf_fields JOIN headers USING (file_id)
    WHERE line != '' AND line_no >= header_no AND (NOT valid OR len(fields) != len(names))
),
matrix AS (
    SELECT file_id, sample_ord, sample_id, count(code) AS n_variants,
           coalesce(string_agg(code::VARCHAR, '' ORDER BY variant_ord), '') AS codes
    FROM samples LEFT JOIN calls USING (file_id, sample_ord) GROUP BY ALL
),
panel AS (SELECT *, row_number() OVER (ORDER BY panel_ord, snp_id) - 1 AS place FROM marker_panel),
first_variants AS (
    SELECT file_id, place, variant_ord, fields[4] != ref_allele OR fields[5] != alt_allele AS other_alleles
    FROM variants JOIN panel USING (snp_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, place ORDER BY variant_ord) = 1
),
typings AS (
    SELECT sample_id, file_id, file_time, min(sample_ord) AS sample_ord,
           row_number() OVER (PARTITION BY sample_id ORDER BY file_time DESC, file_id DESC) AS age,
           count(*) OVER (PARTITION BY sample_id) AS n_files
    FROM samples JOIN valid_files USING (file_id) WHERE n_variants > 0 GROUP BY sample_id, file_id, file_time
),
panel_calls AS (
    SELECT sample_id, file_id, age, place, code, missing
    FROM calls JOIN first_variants USING (file_id, variant_ord) JOIN typings USING (file_id, sample_ord)
),
cohort_calls AS (
    SELECT sample_id, file_id, n_files, place, code IS NULL AS absent, coalesce(code, 3) AS code
    FROM (SELECT sample_id, file_id, n_files, place FROM typings, panel WHERE age = 1)
    LEFT JOIN panel_calls USING (sample_id, file_id, place)
),
cohort AS (
    SELECT sample_id, file_id, n_files, count_if(absent)::INT AS n_absent,
           string_agg(code::VARCHAR, '' ORDER BY place) AS codes
    FROM cohort_calls GROUP BY ALL
)"""

CODE_COUNTS = ", ".join(
    f"count(*) FILTER (code = {code}) AS n_code{code}" for code in (1, 2, 3)
)


def tensor_channel_sql(channel: int) -> str:
    """Return a SQL expression that encodes one tensor channel of `codes` as a bit string."""
    pattern = f"IF(codes = '', '0', translate(codes, '123', '{('110', '101', '011')[channel]}'))"
    return f"left(repeat({pattern}, 42436 // length({pattern}) + 1), 42436)"


TENSOR_MD5 = f"md5({tensor_channel_sql(0)} || {tensor_channel_sql(1)} || {tensor_channel_sql(2)})"

VCF_FOLDER_SCAN = f"""{VCF_CTES}
SELECT file_id,
       CASE WHEN valid IS NULL THEN 'no_header' WHEN NOT valid THEN 'bad_header'
            WHEN n_variants = 0 THEN 'no_variants' ELSE 'ok' END AS status,
       n_lines,
       nullif((SELECT count(*) FROM vcf_lines l WHERE l.file_id = f.file_id AND line_no <= header_no), 0)
           AS header_at,
       coalesce(n_samples, 0) AS n_samples, coalesce(n_variants, 0) AS n_variants,
       (SELECT count(*) FROM rejected r WHERE r.file_id = f.file_id) AS n_rejected
FROM file_times f LEFT JOIN headers USING (file_id) LEFT JOIN valid_files USING (file_id)"""

VCF_SAMPLES = f"{VCF_CTES} SELECT *, count(DISTINCT file_id) OVER (PARTITION BY sample_id) AS n_files FROM samples"

VCF_VARIANTS = f"""{VCF_CTES}
SELECT file_id, variant_ord, line_no, snp_id, fields[1] AS chrom, fields[2] AS pos, fields[3] AS vcf_id,
       fields[4] AS ref_allele, fields[5] AS alt_allele, fields[6] AS qual, fields[7] AS filter_text,
       fields[8] AS info, fields[9] AS call_format,
       snp_id IS NOT NULL AND row_number() OVER (PARTITION BY file_id, snp_id ORDER BY line_no) > 1 AS is_repeat
FROM variants"""

VCF_REJECTED_LINES = f"{VCF_CTES} SELECT * FROM rejected"

VCF_GENOTYPE_MATRIX = f"{VCF_CTES} SELECT * FROM matrix"

GENOTYPE_CALLS = f"""{VCF_CTES}
SELECT file_id, variant_ord, sample_ord, snp_id, sample_id, code
FROM calls JOIN samples USING (file_id, sample_ord)"""

GENOTYPE_TENSOR_EXPORT = f"""{VCF_CTES}
SELECT file_id, sample_ord, sample_id, length(replace(a, '0', ''))::INT AS ones_1,
       length(replace(b, '0', ''))::INT AS ones_2, length(replace(c, '0', ''))::INT AS ones_3,
       md5(a || b || c) AS tensor_md5
FROM (SELECT *, {tensor_channel_sql(0)} AS a, {tensor_channel_sql(1)} AS b, {tensor_channel_sql(2)} AS c FROM matrix)"""

VARIANT_CODE_COUNTS = f"""{VCF_CTES}
SELECT snp_id, count(DISTINCT file_id) AS n_files, count(*) FILTER (sample_ord = 0) AS n_variants, {CODE_COUNTS},
       count(*) FILTER (missing) AS n_missing, avg((code = 3)::INT) AS share_code3
FROM calls WHERE snp_id IS NOT NULL GROUP BY snp_id"""

SAMPLE_CODE_COUNTS = f"""{VCF_CTES}
SELECT file_id, sample_ord, sample_id, {CODE_COUNTS}, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (raw = '') AS n_empty, avg(missing::INT) AS share_missing
FROM samples LEFT JOIN calls USING (file_id, sample_ord) GROUP BY ALL"""

CALL_RECODE_AUDIT = f"""{VCF_CTES}
SELECT left(raw, 3) AS call_start, code, IF(left(raw, 3) IN ('1/0', '1|0'), 2, code) AS unphased_code,
       count(*) AS n_calls, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (length(split_part(raw, ':', 1)) > 3) AS n_cut
FROM calls GROUP BY ALL"""

GENOTYPE_CODE_ROLLUP = f"""{VCF_CTES}
SELECT ['file_chrom', 'file', 'chrom', 'all'][grouping(file_id, chrom) + 1] AS grain, file_id, chrom,
       count(*) FILTER (sample_ord = 0) AS n_variants, {CODE_COUNTS}
FROM calls GROUP BY CUBE (file_id, chrom) HAVING count(*) > 0"""

EXACT_MARKER_CENSUS = f"""{VCF_CTES}
SELECT fields[1] AS chrom, count(*) AS n_variants, count(DISTINCT snp_id) AS n_markers,
       count(DISTINCT file_id) AS n_files
FROM variants WHERE snp_id IS NOT NULL GROUP BY ALL"""

TENSOR_CELL_MAP = f"""{VCF_CTES},
sides AS (SELECT unnest([206, 322]) AS side),
filled AS (
    SELECT n_variants, side, cell % n_variants AS variant_ord, count(*) AS n, min(cell) AS low, max(cell) AS high
    FROM (SELECT *, unnest(range(side * side)) AS cell
          FROM sides, (SELECT DISTINCT n_variants FROM valid_files WHERE n_variants > 0))
    GROUP BY ALL
)
SELECT file_id, side, variant_ord, snp_id, coalesce(n, 0)::INT AS n_cells, (low // side)::INT AS first_row,
       (low % side)::INT AS first_col, (high // side)::INT AS last_row, (high % side)::INT AS last_col
FROM variants JOIN valid_files USING (file_id) JOIN sides ON true
LEFT JOIN filled USING (n_variants, side, variant_ord)"""

PANEL_COVERAGE = f"""{VCF_CTES},
found AS (SELECT file_id, count(*) AS n, count(*) FILTER (other_alleles) AS other FROM first_variants GROUP BY ALL),
layouts AS (
    SELECT file_id, count(*) FILTER (place IS NULL) AS extra, count(place) AS on_panel,
           list(snp_id ORDER BY variant_ord) AS ids
    FROM variants LEFT JOIN panel USING (snp_id) GROUP BY ALL
)
SELECT file_id, n_variants, coalesce(n, 0) AS n_found, (SELECT count(*) FROM panel) - coalesce(n, 0) AS n_absent,
       coalesce(extra, 0) AS n_extra, coalesce(on_panel - n, 0) AS n_repeated,
       coalesce(other, 0) AS n_other_alleles,
       ids IS NOT DISTINCT FROM (SELECT list(snp_id ORDER BY place) FROM panel) AS same_layout
FROM valid_files LEFT JOIN found USING (file_id) LEFT JOIN layouts USING (file_id)"""

SAMPLE_CONCORDANCE = f"""{VCF_CTES},
shared AS (
    SELECT older.sample_id, older.file_id, count(*) AS n, count(*) FILTER (older.code = newest.code) AS same
    FROM panel_calls older JOIN panel_calls newest USING (sample_id, place)
    WHERE newest.age = 1 AND older.age > 1 AND NOT older.missing AND NOT newest.missing GROUP BY ALL
)
SELECT sample_id, file_id, newest_file_id, coalesce(n, 0)::INT AS n_shared, coalesce(same, 0)::INT AS n_equal,
       same / n AS concordance
FROM typings JOIN (SELECT sample_id, file_id AS newest_file_id FROM typings WHERE age = 1) USING (sample_id)
LEFT JOIN shared USING (sample_id, file_id) WHERE age > 1"""

COHORT_GENOTYPES = f"{VCF_CTES} SELECT * FROM cohort"

GENOTYPE_FEATURE_VECTORS = f"""{VCF_CTES}
SELECT sample_id, list((code IN (1, 2))::FLOAT ORDER BY place) || list((code IN (1, 3))::FLOAT ORDER BY place)
                  || list((code IN (2, 3))::FLOAT ORDER BY place) AS features
FROM cohort_calls GROUP BY sample_id"""

GENOTYPE_STORE_UPSERT = f"""{VCF_CTES},
offers AS (SELECT * FROM panel_calls WHERE NOT missing),
winners AS (SELECT sample_id, place, arg_min(code, age) AS code FROM offers GROUP BY ALL),
stored AS (
    SELECT sample_id, count(DISTINCT file_id) AS n_files, arg_min(file_id, age) AS last_file_id
    FROM offers GROUP BY ALL
)
SELECT sample_id, string_agg(coalesce(code, 3)::VARCHAR, '' ORDER BY place) AS codes, count(code)::INT AS n_called,
       n_files, last_file_id
FROM stored JOIN panel ON true LEFT JOIN winners USING (sample_id, place) GROUP BY ALL"""
