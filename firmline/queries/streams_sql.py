"""DuckDB SQL equivalents of the queries in `streams`, evaluated over the complete feed."""

from firmline.queries.shared_sql import DECLARED_PERIODS_CTE, IN_CALENDAR, SOURCES_CTE

_LATEST_FIRST = "updates.first_day DESC, declared_at DESC, update_id DESC"

STREAM_STAGING_INGEST = f"""
WITH {SOURCES_CTE},
judged AS (
    SELECT *, CASE WHEN siret IS NULL THEN 'no_siret'
                   WHEN siret NOT IN (SELECT siret FROM stock) THEN 'not_in_stock'
                   WHEN siret NOT IN (SELECT siret FROM sites) THEN 'not_public'
                   WHEN first_day {IN_CALENDAR} THEN 'accepted' ELSE 'bad_start' END AS outcome
    FROM updates
)
SELECT update_id, outcome, siret, first_day AS date_debut, code_commune, code_tranche
FROM judged JOIN sites USING (siret) WHERE outcome = 'accepted'
UNION ALL BY NAME SELECT update_id, outcome FROM judged WHERE outcome <> 'accepted'
"""

STREAM_LATEST_STATE = f"""
WITH {SOURCES_CTE}
SELECT siret, update_id, first_day AS date_debut, code_ape, etat
FROM updates WHERE siret IS NOT NULL AND first_day {IN_CALENDAR}
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY {_LATEST_FIRST}) = 1
"""

STREAM_VERSION_REFRESH = f"""
WITH {DECLARED_PERIODS_CTE},
winning AS (
    SELECT * FROM declared
    QUALIFY row_number() OVER (PARTITION BY siret, first_day ORDER BY declared_at DESC NULLS LAST, update_id DESC) = 1
),
changes AS (
    SELECT * FROM winning
    QUALIFY [code_ape, etat] IS DISTINCT FROM lag([code_ape, etat]) OVER (PARTITION BY siret ORDER BY first_day)
)
SELECT siret, first_day AS valid_from, lead(first_day) OVER (PARTITION BY siret ORDER BY first_day) AS valid_to,
       valid_to IS NULL AS is_current, code_ape, etat
FROM changes
"""

STREAM_ACTIVE_BY_SECTOR = f"""
WITH {SOURCES_CTE},
starting AS (
    SELECT siret, first_day, coalesce(activity, '00000') AS code_ape, if(state = 'F', 'F', 'A') AS etat
    FROM stock WHERE diffusion = 'O'
),
ending AS (
    SELECT coalesce(updates.code_ape, starting.code_ape) AS code_ape, coalesce(updates.etat, starting.etat) AS etat
    FROM starting LEFT JOIN updates
      ON updates.siret = starting.siret AND updates.first_day {IN_CALENDAR}
     AND updates.first_day >= coalesce(starting.first_day, '-infinity')
    QUALIFY row_number() OVER (PARTITION BY starting.siret ORDER BY {_LATEST_FIRST}) = 1
)
SELECT code_ape, count(*) FILTER (at_start) AS nb_before, count(*) FILTER (NOT at_start) AS nb_active
FROM (SELECT code_ape, etat, true AS at_start FROM starting UNION ALL SELECT code_ape, etat, false FROM ending)
WHERE etat = 'A' GROUP BY ALL
"""

STREAM_DAILY_DECLARATIONS = f"""
WITH {SOURCES_CTE}
SELECT declared_at::DATE AS declared_on, code_departement, count(*) AS nb_updates,
       count(*) FILTER (etat = 'F') AS nb_closed, count(*) FILTER (declared_at::DATE - first_day > 30) AS nb_backdated
FROM updates JOIN sites USING (siret) GROUP BY 1, 2
"""

STREAM_FILING_BURSTS = f"""
WITH {SOURCES_CTE},
marked AS (
    SELECT *, declared_at > lag(declared_at) OVER filed + INTERVAL 30 MINUTE AS breaks
    FROM updates WHERE siret IS NOT NULL WINDOW filed AS (PARTITION BY siret ORDER BY declared_at, update_id)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY siret ORDER BY declared_at, update_id) AS burst FROM marked
)
SELECT siret, first(update_id ORDER BY declared_at, update_id) AS first_update_id,
       last(update_id ORDER BY declared_at, update_id) AS last_update_id, count(*) AS nb_updates,
       (epoch_us(max(declared_at)) - epoch_us(min(declared_at))) // 1000000 AS span_seconds
FROM numbered GROUP BY siret, burst
"""

STREAM_OUTDATED_LOOKUPS = """
SELECT DISTINCT lookup_id, siret FROM activity_lookups JOIN period_updates USING (siret)
WHERE declared_at > asked_at AND declared_at <= asked_at + INTERVAL 720 HOUR
  AND dateDebut BETWEEN DATE '1900-01-01' AND as_of
"""
