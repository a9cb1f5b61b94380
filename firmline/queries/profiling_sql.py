"""DuckDB SQL equivalents of the exact (non-approximate) queries in `profiling`."""

from firmline.queries.shared_sql import IN_CALENDAR, REGION_DEPARTMENTS, SOURCES_CTE

_EARLY_START = "first_day < DATE '1900-01-01'"
_LATE_END = "last_day > DATE '2100-01-01'"

_COLUMN_PROFILE = """(
WITH described AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS kind
    FROM (DESCRIBE {table})
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT '{table}' AS table_name, column_name, ordinal, kind AS data_type, (SELECT count(*) FROM {table}) AS nb_rows,
       (SELECT count(*) FROM {table}) - count(cell) AS nb_null,
       if(kind = 'string', count(*) FILTER (replace(cell, ' ', '') = ''), NULL) AS nb_blank,
       if(kind = 'string', count(*) FILTER (cell IN ('NN', '[ND]')), NULL) AS nb_placeholder,
       if(kind = 'string', max(length(cell))::INT, NULL) AS max_length
FROM described LEFT JOIN cells USING (column_name) GROUP BY column_name, ordinal, kind
)"""

_COLUMN_VARIABILITY = """(
WITH written AS (
    SELECT siret, coalesce('=' || COLUMNS(* EXCLUDE (siret, {dates}))::TEXT, 'null')
    FROM {table} WHERE siret IS NOT NULL
),
cells AS (UNPIVOT written ON COLUMNS(* EXCLUDE (siret)) INTO NAME column_name VALUE cell),
counted AS (SELECT siret, column_name, count(DISTINCT cell) AS nb_values FROM cells GROUP BY ALL)
SELECT '{table}' AS table_name, column_name, count(*) AS nb_sirets, count(*) FILTER (nb_values > 1) AS nb_varying
FROM counted GROUP BY column_name
)"""

FEASIBILITY_REPORT = f"""
WITH {SOURCES_CTE}
SELECT count(*) FILTER (diffusion = 'O' AND commune LIKE '69%') AS nb_diffusibles,
       count(*) FILTER (diffusion = 'O' AND commune LIKE '69%' AND state = 'A') AS nb_actifs,
       count(*) FILTER (band = 'NN') AS nb_nn,
       (SELECT count(*) FILTER (denominationUsuelleEtablissement = '[ND]') FROM stock_historique) AS nb_nd,
       (SELECT count(*) FILTER ({_EARLY_START} OR {_LATE_END}) FROM history) AS nb_dates_aberrantes
FROM stock
"""

VOLUME_REPORT = f"""
WITH {SOURCES_CTE},
department AS (SELECT * FROM stock WHERE commune LIKE '69%'),
whole_region AS (SELECT * FROM stock WHERE commune[:2] IN {REGION_DEPARTMENTS})
SELECT 'all' AS scope_name, count(*) AS nb_stock, count(*) FILTER (diffusion = 'O') AS nb_diffusibles,
       (SELECT count(*) FROM history) AS nb_periods
FROM stock
UNION ALL
SELECT '69', count(*), count(*) FILTER (diffusion = 'O'), (SELECT count(*) FROM history JOIN department USING (siret))
FROM department
UNION ALL
SELECT 'ARA', count(*), count(*) FILTER (diffusion = 'O'),
       (SELECT count(*) FROM history JOIN whole_region USING (siret))
FROM whole_region
"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _COLUMN_PROFILE.format(table=table)
    for table in ("stock_etablissement", "stock_historique")
)

SOURCE_COLUMN_VARIABILITY = " UNION ALL ".join(
    _COLUMN_VARIABILITY.format(table=table, dates=date_cols)
    for table, date_cols in (
        ("stock_historique", "dateDebut, dateFin"),
        ("stock_archive", "release_date"),
    )
)

ABERRANT_PERIODS = f"""
WITH {SOURCES_CTE}
SELECT siret, first_day::TEXT AS date_debut, last_day::TEXT AS date_fin,
       CASE WHEN {_EARLY_START} AND {_LATE_END} THEN 'both' WHEN {_EARLY_START} THEN 'start' ELSE 'end' END AS fault
FROM history WHERE {_EARLY_START} OR {_LATE_END}
"""

CHECK_SOURCE_PERIODS = f"""
WITH {SOURCES_CTE},
periods AS (
    SELECT siret, count(*) AS copies, if(count(last_day) = count(*), max(last_day), NULL) AS ends,
           lead(first_day) OVER (PARTITION BY siret ORDER BY first_day) AS next_start
    FROM history WHERE siret IS NOT NULL AND first_day IS NOT NULL GROUP BY siret, first_day
)
SELECT siret, count(*) AS nb_periods, count(*) FILTER (copies > 1) AS nb_same_day,
       count(*) FILTER (next_start - ends > 1) AS nb_gaps,
       count(next_start) FILTER (ends IS NULL OR ends >= next_start) AS nb_overlaps,
       bool_or(next_start IS NULL AND ends IS NOT NULL) AS last_ended
FROM periods GROUP BY siret HAVING last_ended OR nb_same_day + nb_gaps + nb_overlaps > 0
"""

CHECK_CHANGE_FLAGS = """
WITH attributes (attribute) AS (VALUES ('state'), ('activity'), ('employer')),
dated AS (
    SELECT *, dense_rank() OVER (PARTITION BY siret ORDER BY dateDebut) AS place
    FROM stock_historique WHERE siret IS NOT NULL AND dateDebut IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY siret, dateDebut) = 1
),
cells (siret, place, attribute, content, flag) AS (
    SELECT siret, place, 'state', etatAdministratifEtablissement, changementEtatAdministratifEtablissement FROM dated
    UNION ALL
    SELECT siret, place, 'activity', activitePrincipaleEtablissement, changementActivitePrincipaleEtablissement
    FROM dated
    UNION ALL
    SELECT siret, place, 'employer', caractereEmployeurEtablissement, changementCaractereEmployeurEtablissement
    FROM dated
),
compared AS (
    SELECT later.attribute, later.content IS DISTINCT FROM earlier.content AS changed,
           coalesce(later.flag, false) AS flagged
    FROM cells later JOIN cells earlier
      ON earlier.siret = later.siret AND earlier.attribute = later.attribute AND earlier.place + 1 = later.place
)
SELECT attribute, count(changed) AS nb_compared, count(*) FILTER (changed) AS nb_changed,
       count(*) FILTER (changed AND NOT flagged) AS nb_unflagged,
       count(*) FILTER (flagged AND NOT changed) AS nb_false_flags
FROM attributes LEFT JOIN compared USING (attribute) GROUP BY ALL
"""

RECONCILE_STOCK_HISTORY = f"""
WITH {SOURCES_CTE},
latest AS (
    SELECT * FROM history WHERE siret IS NOT NULL AND first_day {IN_CALENDAR}
    QUALIFY row_number() OVER (
        PARTITION BY siret
        ORDER BY first_day DESC, last_day DESC NULLS FIRST, activity DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
)
SELECT coalesce(stock.siret, latest.siret) AS siret,
       CASE WHEN latest.siret IS NULL THEN 'no_period'
            WHEN stock.siret IS NULL THEN 'not_in_stock'
            WHEN stock.state IS DISTINCT FROM latest.state
                THEN if(stock.activity IS DISTINCT FROM latest.activity, 'both', 'state')
            WHEN stock.activity IS DISTINCT FROM latest.activity THEN 'activity' END AS fault,
       stock.state AS stock_etat, stock.activity AS stock_ape,
       latest.state AS history_etat, latest.activity AS history_ape
FROM stock FULL JOIN latest ON stock.siret = latest.siret WHERE fault IS NOT NULL
"""

DECLARATION_DELAYS = f"""
WITH {SOURCES_CTE},
delays AS (
    SELECT delivery_date, (declared_at::DATE - first_day)::INT AS delay
    FROM updates WHERE siret IS NOT NULL AND first_day {IN_CALENDAR}
)
SELECT delivery_date, count(*) AS nb_updates, quantile_disc(delay, 0.5) AS p50_days,
       quantile_disc(delay, 0.9) AS p90_days, max(delay) AS max_days
FROM delays GROUP BY ALL
"""
