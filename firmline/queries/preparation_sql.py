"""Reference DuckDB SQL for the expected results of the `preparation` queries."""

from firmline.queries.shared_sql import (
    BANDS_CTE,
    IN_CALENDAR,
    VALID_PERIODS_CTE,
    SOURCES_CTE,
    VERSIONS_CTE,
)

_PARSED_LINES_CTE = """
lines AS (
    SELECT *, trim(dateDebut, ' ') AS written,
           CASE WHEN written[:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                 AND written[:4] <> '0000' AND written[11:11] IN ('', ' ', 'T')
                THEN try_cast(written[:10] AS DATE) END AS parsed
    FROM text_extract
)"""

_SINGLE_PERIODS_CTE = f"""{SOURCES_CTE},
single AS (
    SELECT * FROM history WHERE siret IS NOT NULL AND first_day BETWEEN DATE '1900-01-01' AND DATE '2026-06-30'
    QUALIFY count(*) OVER (PARTITION BY siret) = 1
)"""

CLEAN_TEXT_EXTRACT = f"""
WITH {_PARSED_LINES_CTE}
SELECT line_id, siret, parsed::TEXT AS date_debut, etat[:2] AS etat, code_ape,
       repeat('0', 5 - length(code_commune)) || code_commune AS code_commune, code_tranche
FROM lines
"""

VALIDATE_TEXT_EXTRACT = f"""
WITH {_PARSED_LINES_CTE},
judged AS (
    SELECT line_id, concat_ws(',',
        if(siret SIMILAR TO '[0-9]{{14}}', NULL, 'siret'),
        if(parsed IS NULL, 'date_format', NULL),
        if(parsed NOT {IN_CALENDAR}, 'date_range', NULL),
        if(etat IN ('A', 'F'), NULL, 'etat'),
        if(length(code_ape) BETWEEN 1 AND 10, NULL, 'code_ape'),
        if(length(code_commune) = 5, NULL, 'code_commune'),
        if(length(code_tranche) > 5, 'code_tranche', NULL)
    ) AS reasons
    FROM lines
)
SELECT line_id, reasons = '' AS accepted, reasons FROM judged
"""

CONFORM_PERIODS = f"""
WITH {VALID_PERIODS_CTE}, {BANDS_CTE}
SELECT siret, first_day AS date_debut, etat, code_ape, coalesce(edition, 'Inconnu') AS nomenclature, code_commune,
       coalesce(upper(replace(loadable.label, 'ß', 'SS')), 'Inconnu / Non renseigné') AS libelle_commune,
       code_departement, code_tranche, coalesce(bands.label, 'Inconnu / Non renseigné') AS libelle_tranche
FROM loadable LEFT JOIN bands USING (code_tranche)
"""

ACCOUNT_FOR_PERIODS = f"""
WITH {VERSIONS_CTE}, publishable AS (SELECT * FROM history SEMI JOIN sites USING (siret))
SELECT 'no_siret' AS outcome, count(*) AS nb_rows FROM history WHERE siret IS NULL
UNION ALL SELECT 'not_in_stock', count(siret) FROM history ANTI JOIN stock USING (siret)
UNION ALL SELECT 'not_public', count(*) FROM history SEMI JOIN stock USING (siret) ANTI JOIN sites USING (siret)
UNION ALL SELECT 'no_start', count(*) FROM publishable WHERE first_day IS NULL
UNION ALL SELECT 'too_early', count(*) FROM publishable WHERE first_day < DATE '1900-01-01'
UNION ALL SELECT 'future', count(*) FROM publishable WHERE first_day > DATE '2026-07-01'
UNION ALL SELECT 'same_day', count(*) - (SELECT count(*) FROM kept) FROM loadable
UNION ALL SELECT 'unchanged', count(*) - (SELECT count(*) FROM versions) FROM kept
UNION ALL SELECT 'version', count(*) FROM versions
"""

VERSIONS_CLOSED_ON_NEXT_PERIOD = f"""
WITH {VERSIONS_CTE}
SELECT siret, first_day AS valid_from, next_period AS valid_to, next_period IS NULL AS is_current,
       code_commune, code_ape, code_tranche, etat
FROM openings
"""

VERSIONS_TRACKING_EMPLOYER = f"""
WITH {VALID_PERIODS_CTE},
daily AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (
        PARTITION BY siret, first_day ORDER BY last_day DESC NULLS FIRST, employeur DESC NULLS LAST, etat DESC
    ) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY siret ORDER BY first_day)
              - row_number() OVER (PARTITION BY siret, employeur, etat ORDER BY first_day) AS island
    FROM daily
),
spells AS (
    SELECT siret, etat, employeur, island, min(first_day) AS valid_from, count(*) AS nb_periods
    FROM islands GROUP BY ALL
)
SELECT siret, valid_from, lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, etat, employeur, nb_periods
FROM spells
"""

LATEST_PERIOD = f"""
WITH {SOURCES_CTE}
SELECT siret, first_day::TEXT AS date_debut, last_day::TEXT AS date_fin, activity AS code_ape, state AS etat
FROM history WHERE siret IS NOT NULL AND first_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY siret
    ORDER BY first_day DESC, last_day DESC NULLS FIRST, activity DESC NULLS LAST, state DESC NULLS LAST
) = 1
"""

NEW_ESTABLISHMENTS = f"""
WITH {VALID_PERIODS_CTE}
SELECT siret, code_commune, min(first_day) AS first_start, max(first_day) AS last_start, count(*) AS nb_periods
FROM kept ANTI JOIN stored_versions USING (siret) GROUP BY ALL
"""

REPLACED_VERSIONS = f"""
WITH {VALID_PERIODS_CTE} SELECT * FROM stored_versions WHERE siret IN (SELECT siret FROM kept WHERE commune LIKE '69%')
"""

SINGLE_PERIOD_ESTABLISHMENTS = (
    f"WITH {_SINGLE_PERIODS_CTE} SELECT siret, first_day AS date_initiale FROM single"
)

REVISE_SINGLE_PERIODS = f"""
WITH {_SINGLE_PERIODS_CTE}
SELECT siret, first_day AS valid_from, DATE '2026-07-01' AS valid_to, false AS is_current, code_ape, etat FROM single
UNION ALL SELECT siret, DATE '2026-07-01', NULL, true, if(code_ape = '9999Z', '0000Z', '9999Z'), etat FROM single
"""
