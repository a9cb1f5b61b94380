"""DuckDB reference SQL for the queries in `analyses`."""

from firmline.queries.shared_sql import (
    ACTIVE_IN_2020,
    BANDS_CTE,
    FACT_COLUMNS,
    IS_ACTIVE,
    VALID_PERIODS_CTE,
    REGION_DEPARTMENTS,
    VALID_IN_2020,
)

_RELEASE_SNAPSHOTS_CTE = """
releases AS (SELECT release_date, row_number() OVER (ORDER BY release_date) AS place FROM stock_archive GROUP BY 1),
present AS (
    SELECT siret, place, release_date, codeCommuneEtablissement AS commune, trancheEffectifsEtablissement AS band,
           etatAdministratifEtablissement AS state, activitePrincipaleEtablissement AS activity
    FROM stock_archive JOIN releases USING (release_date) WHERE statutDiffusionEtablissement = 'O'
)"""

_SECTOR_COUNTS_CTE = f"""
sectors AS (
    SELECT code_ape, count(*) FILTER ({ACTIVE_IN_2020}) AS nb_2020, count(*) FILTER ({IS_ACTIVE}) AS nb_current,
           nb_current - nb_2020 AS evolution
    FROM stored_versions WHERE code_ape IS NOT NULL GROUP BY code_ape HAVING nb_2020 + nb_current > 0
)"""

WAREHOUSE_COUNTERS = f"""
SELECT count(*) AS nb_versions, count(DISTINCT siret) AS nb_sirets, count(*) FILTER (is_current) AS nb_current,
       count(*) - count(valid_to) AS null_valid_to, count(*) FILTER ({IS_ACTIVE}) AS nb_actifs,
       count(*) FILTER ({ACTIVE_IN_2020}) AS nb_actifs_2020
FROM stored_versions
"""

TOP_SECTORS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, code_ape))::INT AS rang, code_ape, nomenclature,
       count(*) AS nb_etablissements
FROM stored_versions JOIN stored_activities USING (code_ape)
WHERE {IS_ACTIVE} GROUP BY code_ape, nomenclature QUALIFY rang <= 10
"""

TOP_COMMUNES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, libelle_commune))::INT AS rang, libelle_commune,
       count(*) AS nb_etablissements, count(DISTINCT code_commune) AS nb_communes
FROM stored_versions JOIN stored_communes USING (code_commune)
WHERE {IS_ACTIVE} GROUP BY libelle_commune QUALIFY rang <= 10
"""

MOST_VERSIONED = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, siret))::INT AS rang, siret, count(*) AS nb_versions
FROM stored_versions GROUP BY siret QUALIFY rang <= 10
"""

ACTIVE_BY_SIZE_BAND = f"""
WITH active AS (SELECT coalesce(code_tranche, '99') AS code_tranche FROM stored_versions WHERE {IS_ACTIVE})
SELECT code_tranche, coalesce(libelle, 'Inconnu / Non renseigné') AS libelle, count(*) AS nb_etablissements,
       count(*) / (SELECT count(*) FROM active) AS share
FROM active LEFT JOIN stored_bands USING (code_tranche) GROUP BY 1, 2
"""

EMPLOYMENT_ESTIMATE = f"""
WITH {BANDS_CTE}
SELECT coalesce(code_commune[:2], '99') AS code_departement, count(low) AS nb_known,
       count(*) - count(low) AS nb_unknown, coalesce(sum(low), 0)::BIGINT AS jobs_low,
       coalesce(sum((low + high) / 2), 0) AS jobs_mid
FROM stored_versions LEFT JOIN bands USING (code_tranche) WHERE {IS_ACTIVE} GROUP BY ALL
"""

GEOGRAPHY_ROLLUP = f"""
WITH active AS (
    SELECT siret, code_ape, coalesce(code_commune, '99999') AS commune, commune[:2] AS department,
           if(department IN {REGION_DEPARTMENTS}, 'ARA', 'other') AS region, 'all' AS country
    FROM stored_versions WHERE {IS_ACTIVE}
)
SELECT geo_level, area, count(*) AS nb_active, count(DISTINCT siret[:9]) AS nb_firms,
       count(DISTINCT code_ape) AS nb_sectors
FROM active UNPIVOT (area FOR geo_level IN (commune, department, region, country)) GROUP BY ALL
"""

SECTOR_SPECIALISATION = f"""
WITH cells AS (
    SELECT code_commune[:2] AS code_departement, code_ape[:2] AS division, count(*) AS nb_active
    FROM stored_versions WHERE {IS_ACTIVE} AND code_commune IS NOT NULL AND code_ape IS NOT NULL GROUP BY ALL
)
SELECT *, nb_active / sum(nb_active) OVER (PARTITION BY code_departement) AS local_share,
       local_share / (sum(nb_active) OVER (PARTITION BY division) / sum(nb_active) OVER ()) AS quotient
FROM cells
"""

LEADING_SECTORS_FROM_SOURCES = f"""
WITH {VALID_PERIODS_CTE},
latest AS (SELECT * FROM kept QUALIFY first_day = max(first_day) OVER (PARTITION BY siret))
SELECT code_departement,
       (row_number() OVER (PARTITION BY code_departement ORDER BY count(*) DESC, code_ape))::INT AS rang,
       code_ape, count(*) AS nb_etablissements
FROM latest WHERE etat = 'A' GROUP BY code_departement, code_ape QUALIFY rang <= 10
"""

TERRITORY_PROFILE = f"""
WITH {VALID_PERIODS_CTE},
ordered AS (SELECT *, lag(etat) OVER (PARTITION BY siret ORDER BY first_day) AS etat_before FROM kept),
lives AS (
    SELECT code_departement, siret, arg_max(etat, first_day) AS etat_now, min(first_day) AS opened,
           arg_max(etat, first_day) FILTER (first_day <= DATE '2020-01-01') AS etat_2020,
           count(*) FILTER (etat = 'F' AND etat_before = 'A' AND year(first_day) >= 2015) AS closures
    FROM ordered GROUP BY ALL
)
SELECT code_departement, count(*) AS nb_sirets, count(*) FILTER (etat_now = 'A') AS nb_active,
       count(*) FILTER (etat_2020 = 'A') AS nb_active_2020, count(*) FILTER (year(opened) >= 2015) AS nb_creations,
       sum(closures)::BIGINT AS nb_closures, nb_creations - nb_closures AS balance
FROM lives GROUP BY code_departement
"""

VERSIONS_AS_OF = f"SELECT {FACT_COLUMNS} FROM stored_versions WHERE {VALID_IN_2020}"

SECTORS_AS_OF = f"""
SELECT code_ape, count(*) AS nb_etablissements FROM stored_versions WHERE {ACTIVE_IN_2020} GROUP BY ALL
"""

ACTIVITY_AS_OF = """
SELECT lookup_id, request.siret, valid_from, code_ape, etat
FROM activity_lookups request LEFT JOIN stored_versions answer
  ON answer.siret = request.siret AND valid_from <= as_of AND coalesce(valid_to, 'infinity') > as_of
QUALIFY row_number() OVER (
    PARTITION BY lookup_id ORDER BY valid_from DESC, code_ape DESC NULLS LAST, etat DESC NULLS LAST
) = 1
"""

SECTOR_EVOLUTION = f"""
WITH {_SECTOR_COUNTS_CTE} SELECT * FROM stored_activities JOIN sectors USING (code_ape) WHERE nb_current > 0
"""

SECTOR_MOVERS = f"""
WITH {_SECTOR_COUNTS_CTE},
ranked AS (
    SELECT 'up' AS direction, (row_number() OVER (ORDER BY evolution DESC, code_ape))::INT AS rang, * FROM sectors
    UNION ALL SELECT 'down', (row_number() OVER (ORDER BY evolution, code_ape))::INT, * FROM sectors
)
SELECT * FROM ranked WHERE rang <= 10
"""

GROWTH_AGAINST_EXPECTATION = f"""
WITH counted AS (
    SELECT coalesce(code_commune[:2], '99') AS code_departement, coalesce(code_ape[:2], '00') AS division,
           {ACTIVE_IN_2020} AS was_active, {IS_ACTIVE} AS is_active
    FROM stored_versions WHERE was_active OR is_active
),
rates AS (
    SELECT division, count(*) FILTER (is_active) / nullif(count(*) FILTER (was_active), 0) AS rate
    FROM counted GROUP BY ROLLUP (division)
),
cells AS (
    SELECT code_departement, division, count(*) FILTER (was_active) AS earlier, count(*) FILTER (is_active) AS later
    FROM counted GROUP BY ALL
)
SELECT code_departement, sum(earlier)::BIGINT AS nb_past, sum(later)::BIGINT AS nb_current,
       coalesce(sum(earlier) * (SELECT rate FROM rates WHERE division IS NULL), 0) AS expected_national,
       coalesce(sum(earlier * rate), 0) AS expected_by_sector,
       nb_current / nullif(expected_by_sector, 0) AS local_factor
FROM cells JOIN rates USING (division) GROUP BY code_departement
"""

CHANGED_ACTIVITY = """
SELECT siret, count(DISTINCT code_ape) AS nb_activities FROM stored_versions GROUP BY ALL HAVING nb_activities >= 2
"""

ACTIVITY_CHANGE_TIMELINES = f"""
SELECT siret,
       (row_number() OVER (
           PARTITION BY siret
           ORDER BY valid_from, etat NULLS FIRST, code_ape NULLS FIRST, valid_to NULLS FIRST, is_current NULLS FIRST
       ))::INT AS version_no,
       valid_from, valid_to, is_current, etat, code_ape
FROM stored_versions SEMI JOIN ({CHANGED_ACTIVITY}) USING (siret)
"""

MONTHLY_ACTIVE_SERIES = """
WITH located AS (SELECT coalesce(code_commune[:2], '99') AS code_departement, * FROM stored_versions),
calendar AS (
    SELECT code_departement,
           unnest(generate_series(DATE '2015-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT code_departement FROM located)
),
counted AS (
    SELECT code_departement, month_start,
           count(*) FILTER (etat = 'A' AND valid_from <= month_start
                            AND (valid_to IS NULL OR valid_to > month_start)) AS nb_active
    FROM calendar JOIN located USING (code_departement) GROUP BY ALL
)
SELECT *, nb_active - lag(nb_active) OVER (PARTITION BY code_departement ORDER BY month_start) AS net_change
FROM counted
"""

RELEASE_CHANGES = f"""
WITH {_RELEASE_SNAPSHOTS_CTE},
earlier AS (SELECT * REPLACE (place + 1 AS place) FROM present),
compared AS (
    SELECT place, siret,
           CASE WHEN earlier.release_date IS NULL THEN 'added'
                WHEN later.release_date IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           if(change_kind = 'changed', earlier.commune IS DISTINCT FROM later.commune, NULL) AS commune_changed,
           if(change_kind = 'changed', earlier.band IS DISTINCT FROM later.band, NULL) AS band_changed,
           if(change_kind = 'changed', earlier.state IS DISTINCT FROM later.state, NULL) AS state_changed,
           if(change_kind = 'changed', earlier.activity IS DISTINCT FROM later.activity, NULL) AS activity_changed
    FROM earlier FULL JOIN present later USING (siret, place)
)
SELECT release_date, compared.* EXCLUDE (place) FROM compared JOIN releases USING (place)
WHERE place > 1 AND coalesce(commune_changed OR band_changed OR state_changed OR activity_changed, true)
"""

VERSIONS_FROM_RELEASES = f"""
WITH {_RELEASE_SNAPSHOTS_CTE},
islands AS (
    SELECT siret, place, release_date, coalesce(commune, '99999') AS code_commune, coalesce(band, '99') AS code_tranche,
           place - row_number() OVER (PARTITION BY siret, code_commune, code_tranche ORDER BY place) AS island
    FROM present
),
runs AS (
    SELECT siret, code_commune, code_tranche, island, min(release_date) AS valid_from, max(place) + 1 AS place
    FROM islands GROUP BY ALL
)
SELECT siret, valid_from, release_date AS valid_to, release_date IS NULL AS is_current, code_commune, code_tranche
FROM runs LEFT JOIN releases USING (place)
"""

FULLY_DATED_VERSIONS = f"""
WITH {VALID_PERIODS_CTE}, {_RELEASE_SNAPSHOTS_CTE},
sightings AS (
    SELECT siret, DATE '2026-07-01' AS seen_on, code_commune, code_tranche FROM sites
    UNION ALL
    SELECT siret, release_date, coalesce(commune, '99999'), coalesce(band, '99')
    FROM present WHERE release_date < DATE '2026-07-01'
),
situations AS (
    SELECT *, if(seen_on = min(seen_on) OVER (PARTITION BY siret), least(seen_on, DATE '1900-01-01'), seen_on) AS since
    FROM sightings
),
moments AS (SELECT siret, first_day AS valid_from FROM kept UNION SELECT siret, seen_on FROM sightings),
openings AS (
    SELECT moments.siret, valid_from, situations.code_commune, code_ape, situations.code_tranche, etat,
           [situations.code_commune, code_ape, situations.code_tranche, etat] AS tracked
    FROM moments
    ASOF JOIN kept ON kept.siret = moments.siret AND valid_from >= first_day
    ASOF JOIN situations ON situations.siret = moments.siret AND valid_from >= since
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY moments.siret ORDER BY valid_from)
)
SELECT siret, valid_from, lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, code_commune, code_ape, code_tranche, etat
FROM openings
"""
