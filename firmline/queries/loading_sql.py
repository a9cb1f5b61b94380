"""Reference DuckDB SQL for the expected results of the `loading` queries."""

from firmline.queries.shared_sql import (
    BANDS_CTE,
    DECLARED_PERIODS_CTE,
    FACT_COLUMNS,
    IS_ACTIVE,
    VALID_PERIODS_CTE,
    REGION_DEPARTMENTS,
    SOURCES_CTE,
    VERSIONS_CTE,
)

_CALENDAR_DAYS = "DATE '2026-07-01' - DATE '1900-01-01' + 1"

_ARCHIVED_SITES_CTE = """
archived AS (
    SELECT siret, codeCommuneEtablissement AS commune FROM stock_archive
    WHERE statutDiffusionEtablissement = 'O' AND release_date = (SELECT max(release_date) FROM stock_archive)
)"""

REBUILD_WAREHOUSE = f"WITH {VERSIONS_CTE} SELECT {FACT_COLUMNS} FROM versions"

REBUILD_REGION_WAREHOUSE = f"""
WITH {VERSIONS_CTE}, regional AS (SELECT * FROM versions WHERE commune[:2] IN {REGION_DEPARTMENTS})
SELECT 'staging' AS table_name, count(*) AS nb_rows
FROM history JOIN sites USING (siret) WHERE commune[:2] IN {REGION_DEPARTMENTS}
UNION ALL SELECT 'dim_date', {_CALENDAR_DAYS}
UNION ALL SELECT 'dim_commune', count(DISTINCT code_commune) FROM regional
UNION ALL SELECT 'dim_activite', count(DISTINCT code_ape) FROM regional
UNION ALL SELECT 'dim_tranche_effectifs', count(DISTINCT code_tranche) FROM regional
UNION ALL SELECT 'fait_etablissement_version', count(*) FROM regional
"""

RESUME_STOPPED_REBUILD = f"""
WITH {VERSIONS_CTE}
SELECT code_commune, count(*) AS nb_versions, count(DISTINCT siret) AS nb_sirets,
       count(*) FILTER ({IS_ACTIVE}) AS nb_active, max(valid_from) AS last_change
FROM versions WHERE commune LIKE '69%' GROUP BY ALL
"""

ACQUIRE_STAGING = """
SELECT period.*
           EXCLUDE (denominationUsuelleEtablissement, enseigne1Etablissement, enseigne2Etablissement,
                    enseigne3Etablissement)
           REPLACE (period.dateDebut::TEXT AS dateDebut, period.dateFin::TEXT AS dateFin),
       site.codeCommuneEtablissement, site.libelleCommuneEtablissement, site.trancheEffectifsEtablissement
FROM stock_historique period JOIN stock_etablissement site USING (siret)
WHERE site.statutDiffusionEtablissement = 'O' AND site.codeCommuneEtablissement LIKE '69%'
"""

RELOAD_STAGING_SCOPE = f"""
WITH {SOURCES_CTE}, {_ARCHIVED_SITES_CTE},
staged_sites AS (
    SELECT siret, code_commune FROM sites WHERE code_departement NOT IN ('69', '38')
    UNION ALL SELECT siret, commune FROM archived WHERE commune[:2] IN ('69', '38')
)
SELECT code_commune, code_commune[:2] AS code_departement, count(*) AS nb_rows, count(DISTINCT siret) AS nb_sirets
FROM history JOIN staged_sites USING (siret) GROUP BY ALL
"""

ACQUIRE_WITH_FALLBACK = f"""
WITH {_ARCHIVED_SITES_CTE}
SELECT coalesce(commune[:2], '99') AS code_departement, 'fallback' AS source_pair,
       count(*) AS nb_rows, count(DISTINCT siret) AS nb_sirets
FROM stock_historique JOIN archived USING (siret) GROUP BY code_departement
"""

REFRESH_WAREHOUSE = f"""
WITH {VERSIONS_CTE}, recomputed AS (SELECT {FACT_COLUMNS} FROM versions WHERE commune LIKE '69%')
SELECT * FROM recomputed
UNION ALL SELECT {FACT_COLUMNS} FROM stored_versions ANTI JOIN recomputed USING (siret)
"""

APPLY_MONTHLY_UPDATES = f"""
WITH {DECLARED_PERIODS_CTE},
deliveries AS (SELECT DISTINCT delivery_date AS delivered FROM period_updates),
winning AS (
    SELECT * FROM deliveries JOIN declared ON coalesce(delivery_date, '-infinity') <= delivered
    QUALIFY row_number() OVER (
        PARTITION BY delivered, siret, first_day ORDER BY declared_at DESC NULLS LAST, update_id DESC
    ) = 1
),
marked AS (
    SELECT delivered, siret, etat, [code_ape, etat] IS DISTINCT FROM lag([code_ape, etat]) OVER timeline AS opens,
           lead(first_day) OVER timeline IS NULL AS is_current
    FROM winning WINDOW timeline AS (PARTITION BY delivered, siret ORDER BY first_day)
)
SELECT delivered AS delivery_date, count(*) FILTER (opens) AS nb_versions, count(DISTINCT siret) AS nb_sirets,
       count(*) FILTER (is_current) AS nb_current, count(*) FILTER ({IS_ACTIVE}) AS nb_active
FROM deliveries LEFT JOIN marked USING (delivered) GROUP BY ALL
"""

FACT_REVISION_LOG = f"""
WITH {SOURCES_CTE},
loads AS (
    SELECT loaded, row_number() OVER (ORDER BY loaded) AS number, lead(loaded) OVER (ORDER BY loaded) AS next_load
    FROM (SELECT DISTINCT delivery_date AS loaded FROM period_updates)
),
declared AS (
    SELECT *
    FROM (SELECT siret, first_day, last_day, code_ape, etat FROM history UNION ALL BY NAME FROM updates) periods
    SEMI JOIN sites USING (siret)
),
winning AS (
    SELECT * FROM loads JOIN declared
    ON coalesce(delivery_date, '-infinity') <= loaded AND first_day BETWEEN DATE '1900-01-01' AND loaded
    QUALIFY row_number() OVER (
        PARTITION BY loaded, siret, first_day
        ORDER BY declared_at DESC NULLS LAST, update_id DESC, last_day DESC NULLS FIRST, code_ape DESC, etat DESC
    ) = 1
),
changes AS (
    SELECT * FROM winning WINDOW timeline AS (PARTITION BY loaded, siret ORDER BY first_day)
    QUALIFY [code_ape, etat] IS DISTINCT FROM lag([code_ape, etat]) OVER timeline
),
facts AS (SELECT *, lead(first_day) OVER (PARTITION BY loaded, siret ORDER BY first_day) AS valid_to FROM changes),
runs AS (
    SELECT *, number - row_number() OVER same_version AS run
    FROM facts WINDOW same_version AS (PARTITION BY siret, first_day, valid_to, code_ape, etat ORDER BY number)
)
SELECT siret, first_day AS valid_from, valid_to, code_ape, etat, min(loaded) AS known_from,
       if(count(next_load) = count(*), max(next_load), NULL) AS known_to
FROM runs GROUP BY siret, first_day, valid_to, code_ape, etat, run
"""

RESET_WAREHOUSE = f"""
SELECT 'dim_date' AS table_name, 0::BIGINT AS rows_before, {_CALENDAR_DAYS} AS rows_loaded, rows_loaded AS rows_reset
UNION ALL SELECT 'dim_commune', 0, count(*), 0 FROM stored_communes
UNION ALL SELECT 'dim_activite', 0, count(*), 0 FROM stored_activities
UNION ALL SELECT 'dim_tranche_effectifs', 0, count(*), 0 FROM stored_bands
UNION ALL SELECT 'fait_etablissement_version', 0, count(*), 0 FROM stored_versions
"""

MERGE_DIM_COMMUNE = f"""
WITH {VALID_PERIODS_CTE}
SELECT *, false AS is_new FROM stored_communes
UNION ALL
SELECT code_commune, coalesce(min(upper(replace(label, 'ß', 'SS'))), 'Inconnu / Non renseigné'),
       code_commune[:2], true
FROM loadable ANTI JOIN stored_communes USING (code_commune) GROUP BY code_commune
"""

MERGE_DIM_ACTIVITE = f"""
WITH {VERSIONS_CTE}
SELECT *, false AS is_new FROM stored_activities
UNION ALL
SELECT code_ape, coalesce(min(edition), 'Inconnu'), true
FROM versions ANTI JOIN stored_activities USING (code_ape) GROUP BY code_ape
"""

MERGE_DIM_TRANCHE = f"""
WITH {VALID_PERIODS_CTE}, {BANDS_CTE}
SELECT *, false AS is_new FROM stored_bands
UNION ALL
SELECT DISTINCT code_tranche, coalesce(bands.label, 'Inconnu / Non renseigné'), true
FROM loadable LEFT JOIN bands USING (code_tranche) ANTI JOIN stored_bands USING (code_tranche)
"""
