"""Reference DuckDB SQL for the expected results of the `checks` queries."""

from firmline.queries.shared_sql import IN_CALENDAR, SOURCES_CTE, VERSIONS_CTE

CHECK_UNIQUE_VERSIONS = """
SELECT siret, valid_from, count(*) AS nb_rows, count(DISTINCT whole_row) AS nb_distinct
FROM stored_versions whole_row GROUP BY siret, valid_from HAVING nb_rows > 1
"""

CHECK_ONE_CURRENT = """
SELECT siret, count(*) AS nb_versions, count(*) FILTER (is_current) AS nb_current
FROM stored_versions GROUP BY ALL HAVING nb_current <> 1
"""

CHECK_REFERENCES = f"""
WITH missing (column_name, missing_value, siret) AS (
    SELECT 'code_commune', code_commune, siret FROM stored_versions ANTI JOIN stored_communes USING (code_commune)
    UNION ALL SELECT 'code_ape', code_ape, siret FROM stored_versions ANTI JOIN stored_activities USING (code_ape)
    UNION ALL
    SELECT 'code_tranche', code_tranche, siret FROM stored_versions ANTI JOIN stored_bands USING (code_tranche)
    UNION ALL SELECT 'valid_from', valid_from::TEXT, siret FROM stored_versions WHERE valid_from NOT {IN_CALENDAR}
    UNION ALL SELECT 'valid_to', valid_to::TEXT, siret FROM stored_versions WHERE valid_to NOT {IN_CALENDAR}
)
SELECT column_name, missing_value, count(*) AS nb_rows, min(siret) AS first_siret
FROM missing WHERE missing_value IS NOT NULL GROUP BY ALL
"""

CHECK_ROW_RULES = """
WITH tested AS (
    SELECT siret, valid_from,
           is_current IS NULL OR code_commune IS NULL OR code_ape IS NULL OR etat IS NULL AS required,
           length(siret) > 14 OR length(code_commune) > 5 OR length(code_ape) > 10
               OR length(code_tranche) > 5 OR length(etat) > 20 AS too_long,
           etat NOT IN ('A', 'F') AS bad_state,
           valid_to <= valid_from AS bad_interval,
           (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL) AS current_flag
    FROM stored_versions
)
SELECT siret, valid_from, rule_name, count(*) AS nb_rows
FROM tested UNPIVOT (broken FOR rule_name IN (required, too_long, bad_state, bad_interval, current_flag))
WHERE broken GROUP BY ALL
"""

CHECK_CONTIGUOUS = """
WITH intervals AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from, valid_to NULLS LAST) AS next_from
    FROM (SELECT DISTINCT siret, valid_from, valid_to FROM stored_versions)
)
SELECT *, CASE WHEN valid_to IS NULL THEN 'open' WHEN valid_to < next_from THEN 'gap' ELSE 'overrun' END AS fault,
       abs(next_from - valid_to)::INT AS nb_days
FROM intervals WHERE next_from IS NOT NULL AND valid_to IS DISTINCT FROM next_from
"""

CHECK_NO_OVERLAP = """
WITH spans AS MATERIALIZED (
    SELECT row_number() OVER () AS id, siret, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM stored_versions
)
SELECT siret, count(DISTINCT one.id) AS nb_overlapping, min(greatest(one.valid_from, other.valid_from)) AS first_day
FROM spans one JOIN spans other USING (siret)
WHERE one.id <> other.id AND greatest(one.valid_from, other.valid_from) < least(one.valid_to, other.valid_to)
GROUP BY ALL
"""


def _duplicate_key_count_sql(key: str, table: str) -> str:
    return f"count(*) FROM (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)"


AUDIT_WAREHOUSE = f"""
WITH starts AS (
    SELECT siret, valid_from, max(coalesce(valid_to, 'infinity')) AS reach,
           lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS next_from
    FROM stored_versions GROUP BY siret, valid_from
),
breaches (rule_name, times) AS (
    SELECT unnest(['required', 'too_long', 'bad_state', 'bad_interval', 'current_flag']), 0
    UNION ALL SELECT rule_name, nb_rows FROM ({CHECK_ROW_RULES})
    UNION ALL SELECT 'unknown_' || unnest(['valid_from', 'valid_to', 'code_commune', 'code_ape', 'code_tranche']), 0
    UNION ALL SELECT 'unknown_' || column_name, nb_rows FROM ({CHECK_REFERENCES}) WHERE column_name LIKE 'code%'
    UNION ALL SELECT 'unknown_valid_from', count(*) FROM stored_versions ANTI JOIN stored_dates ON valid_from = date_id
    UNION ALL SELECT 'unknown_valid_to', count(valid_to)
              FROM stored_versions ANTI JOIN stored_dates ON valid_to = date_id
    UNION ALL SELECT 'duplicate_key', count(DISTINCT siret) FROM ({CHECK_UNIQUE_VERSIONS})
    UNION ALL SELECT 'not_one_current', count(*) FROM ({CHECK_ONE_CURRENT})
    UNION ALL SELECT 'empty_interval', count(DISTINCT siret) FROM stored_versions WHERE valid_to <= valid_from
    UNION ALL SELECT 'gap', count(DISTINCT siret) FROM starts WHERE reach < next_from
    UNION ALL SELECT 'overlap', count(*) FROM ({CHECK_NO_OVERLAP})
    UNION ALL SELECT 'dim_date.duplicate_key', {_duplicate_key_count_sql("date_id", "stored_dates")}
    UNION ALL SELECT 'dim_commune.duplicate_key', {_duplicate_key_count_sql("code_commune", "stored_communes")}
    UNION ALL SELECT 'dim_activite.duplicate_key', {_duplicate_key_count_sql("code_ape", "stored_activities")}
    UNION ALL SELECT 'dim_tranche_effectifs.duplicate_key', {_duplicate_key_count_sql("code_tranche", "stored_bands")}
    UNION ALL SELECT unnest(['dim_commune', 'dim_activite', 'dim_tranche_effectifs']) || '.outside_domain', 0
    UNION ALL SELECT 'dim_date.too_long', 0
    UNION ALL SELECT 'dim_date.required', count(*) FROM stored_dates
              WHERE annee IS NULL OR trimestre IS NULL OR mois IS NULL
    UNION ALL SELECT 'dim_date.outside_domain', count(DISTINCT date_id) FROM stored_dates
              WHERE trimestre NOT BETWEEN 1 AND 4 OR mois NOT BETWEEN 1 AND 12
    UNION ALL SELECT 'dim_date.wrong_part', count(*) FROM stored_dates
              WHERE annee <> year(date_id) OR trimestre <> quarter(date_id) OR mois <> month(date_id)
    UNION ALL SELECT 'dim_date.missing_day', coalesce(max(date_id) - DATE '1899-12-31', 0) - count(DISTINCT date_id)
              FROM stored_dates WHERE date_id >= DATE '1900-01-01'
    UNION ALL SELECT 'dim_commune.required', count(*) FROM stored_communes
              WHERE code_commune || libelle_commune || code_departement IS NULL
    UNION ALL SELECT 'dim_commune.too_long', count(*) FROM stored_communes
              WHERE length(code_commune) > 5 OR length(libelle_commune) > 100 OR length(code_departement) > 3
    UNION ALL SELECT 'dim_activite.required', count(*) FROM stored_activities WHERE code_ape || nomenclature IS NULL
    UNION ALL SELECT 'dim_activite.too_long', count(*) FROM stored_activities
              WHERE length(code_ape) > 10 OR length(nomenclature) > 20
    UNION ALL SELECT 'dim_tranche_effectifs.required', count(*) FROM stored_bands WHERE code_tranche || libelle IS NULL
    UNION ALL SELECT 'dim_tranche_effectifs.too_long', count(*) FROM stored_bands
              WHERE length(code_tranche) > 5 OR length(libelle) > 100
)
SELECT rule_name, sum(times)::BIGINT AS nb_breaches FROM breaches GROUP BY ALL
"""

REPAIR_STORED_VERSIONS = f"""
WITH filled AS (
    SELECT siret, valid_from, valid_to AS stored_end, coalesce(code_commune, '99999') AS code_commune,
           coalesce(code_ape, '00000') AS code_ape, coalesce(code_tranche, '99') AS code_tranche,
           if(etat = 'F', 'F', 'A') AS etat
    FROM stored_versions WHERE valid_from {IN_CALENDAR}
),
daily AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY siret, valid_from
        ORDER BY stored_end DESC NULLS FIRST, code_ape DESC, etat DESC, code_commune DESC, code_tranche DESC
    ) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY [code_ape, etat] IS DISTINCT FROM lag([code_ape, etat]) OVER (PARTITION BY siret ORDER BY valid_from)
)
SELECT siret, valid_from, lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, code_commune, code_ape, code_tranche, etat
FROM changes
"""

PURGE_RESTRICTED = f"""
WITH {SOURCES_CTE},
judged AS (
    SELECT coalesce(code_commune[:2], '99') AS code_departement, stored_versions.siret,
           CASE WHEN stock.siret IS NULL THEN 'vanished' WHEN diffusion = 'O' THEN 'kept' ELSE 'restricted' END AS fate
    FROM stored_versions LEFT JOIN stock ON stock.siret = stored_versions.siret
)
SELECT code_departement, count(*) FILTER (fate = 'kept') AS nb_kept,
       count(*) FILTER (fate = 'restricted') AS nb_restricted, count(*) FILTER (fate = 'vanished') AS nb_vanished,
       count(DISTINCT siret) FILTER (fate <> 'kept') AS nb_sirets_erased
FROM judged GROUP BY ALL
"""

WAREHOUSE_DRIFT = f"""
WITH {VERSIONS_CTE},
rebuilt AS (SELECT siret, valid_from, valid_to, code_ape, etat FROM versions),
held AS (SELECT siret, valid_from, valid_to, code_ape, etat FROM stored_versions),
unshared AS ((FROM rebuilt EXCEPT FROM held) UNION (FROM held EXCEPT FROM rebuilt)),
sizes AS (
    SELECT siret, coalesce(one.size, 0) AS nb_rebuilt, coalesce(other.size, 0) AS nb_stored
    FROM (SELECT siret, count(*) AS size FROM rebuilt GROUP BY ALL) one
    FULL JOIN (SELECT siret, count(*) AS size FROM held GROUP BY ALL) other USING (siret)
)
SELECT siret,
       CASE WHEN nb_stored = 0 THEN 'only_rebuilt' WHEN nb_rebuilt = 0 THEN 'only_stored'
            WHEN siret IN (SELECT siret FROM unshared) THEN 'different' ELSE 'same' END AS drift,
       nb_rebuilt, nb_stored
FROM sizes
"""

KEY_FIGURE_SHIFTS = f"""
WITH {VERSIONS_CTE},
facts AS (
    SELECT false AS rebuilt, coalesce(code_commune[:2], '99') AS code_departement, siret, is_current, etat
    FROM stored_versions
    UNION ALL SELECT true, code_departement, siret, is_current, etat FROM versions
),
counted AS (
    SELECT 'nb_versions' AS figure, rebuilt, code_departement, siret FROM facts
    UNION ALL SELECT DISTINCT 'nb_sirets', rebuilt, code_departement, siret FROM facts
    UNION ALL SELECT 'nb_current', rebuilt, code_departement, siret FROM facts WHERE is_current
    UNION ALL SELECT 'nb_active', rebuilt, code_departement, siret FROM facts WHERE is_current AND etat = 'A'
)
SELECT code_departement, figure, count(*) FILTER (NOT rebuilt) AS nb_before, count(*) FILTER (rebuilt) AS nb_after,
       (nb_after - nb_before) / nullif(nb_before, 0) AS shift
FROM counted GROUP BY code_departement, figure
"""
