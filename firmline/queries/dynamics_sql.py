"""Reference DuckDB SQL for the expected results of the `dynamics` queries."""

from firmline.queries.shared_sql import IN_CALENDAR, SOURCES_CTE

_YEARS_CTE = "plausible AS (SELECT unnest(range(2015, 2027))::INT AS annee)"

_TRANSITIONS_CTE = """
transitions AS (
    SELECT *, year(valid_from)::INT AS annee, row_number() OVER timeline AS place,
           lag(etat) OVER timeline AS etat_before, lag(code_ape) OVER timeline AS ape_before
    FROM stored_versions
    WINDOW timeline AS (PARTITION BY siret ORDER BY valid_from, etat NULLS FIRST, code_ape NULLS FIRST)
    QUALIFY annee BETWEEN 2015 AND 2026
)"""

_RECODINGS_CTE = f"""{SOURCES_CTE},
coded AS (
    SELECT * FROM history
    WHERE siret IS NOT NULL AND edition IS NOT NULL AND activity IS NOT NULL AND first_day {IN_CALENDAR}
    QUALIFY row_number() OVER (PARTITION BY siret, first_day ORDER BY edition DESC, activity DESC) = 1
),
steps AS (
    SELECT lag(edition) OVER timeline AS from_edition, lag(activity) OVER timeline AS from_ape,
           edition AS to_edition, activity AS to_ape
    FROM coded WINDOW timeline AS (PARTITION BY siret ORDER BY first_day)
),
recodings AS (SELECT *, count(*) AS times FROM steps WHERE from_edition <> to_edition GROUP BY ALL)"""

_RELOCATIONS_CTE = f"""{SOURCES_CTE},
dated AS (SELECT * FROM stock WHERE diffusion = 'O' AND siren IS NOT NULL AND created {IN_CALENDAR}),
relocations AS (
    SELECT closed.siret, opened.siret AS successor_siret, closed.first_day AS closed_on,
           (opened.created - closed.first_day)::INT AS gap_days,
           closed.commune AS from_commune, opened.commune AS to_commune
    FROM dated closed JOIN dated opened USING (siren)
    WHERE closed.state = 'F' AND closed.first_day > closed.created AND gap_days BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY closed.siret ORDER BY opened.created, opened.siret) = 1
)"""

CREATIONS_PER_YEAR = f"""
WITH {_YEARS_CTE}, created AS (SELECT siret, year(min(valid_from)) AS created_in FROM stored_versions GROUP BY ALL)
SELECT annee, count(siret) AS nb_creations FROM plausible LEFT JOIN created ON created_in = annee GROUP BY ALL
"""

CLOSURES_PER_YEAR = f"""
WITH {_YEARS_CTE}, {_TRANSITIONS_CTE}
SELECT annee, count(*) FILTER (etat_before = 'A' AND etat = 'F') AS nb_closures,
       count(*) FILTER (etat_before = 'F' AND etat = 'A') AS nb_reopenings
FROM plausible LEFT JOIN transitions USING (annee) GROUP BY ALL
"""

NET_BALANCE_BY_SECTOR = f"""
WITH {_TRANSITIONS_CTE}
SELECT annee, coalesce(code_ape, '00000') AS code_ape, count(*) FILTER (place = 1) AS nb_creations,
       count(*) FILTER (etat_before = 'A' AND etat = 'F') AS nb_closures, nb_creations - nb_closures AS balance
FROM transitions GROUP BY 1, 2 HAVING nb_creations + nb_closures > 0
"""

FIRM_DEMOGRAPHY = """
WITH states AS (
    SELECT siret[:9] AS siren, valid_from, max(etat) AS etat,
           lead(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS until
    FROM stored_versions GROUP BY siret, valid_from
),
sizes AS (
    SELECT siren, moment,
           count(*) FILTER (etat = 'A' AND valid_from <= moment AND coalesce(until > moment, true)) AS sites
    FROM (SELECT DISTINCT siren, valid_from AS moment FROM states) JOIN states USING (siren) GROUP BY ALL
),
compared AS (
    SELECT year(moment) AS annee, sites, lag(sites, 1, 0) OVER timeline AS earlier,
           coalesce(max(sites) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak
    FROM sizes WINDOW timeline AS (PARTITION BY siren ORDER BY moment)
)
SELECT annee::INT AS annee, count(*) FILTER (sites > 0 AND peak = 0) AS nb_births,
       count(*) FILTER (sites = 0 AND earlier > 0) AS nb_deaths,
       count(*) FILTER (sites > 0 AND earlier = 0 AND peak > 0) AS nb_revivals,
       count(*) FILTER (sites > earlier AND earlier > 0) AS nb_expansions,
       count(*) FILTER (sites < earlier AND sites > 0) AS nb_contractions
FROM range(2015, 2027) years (annee) LEFT JOIN compared USING (annee) GROUP BY ALL
"""

ACTIVITY_TRANSITIONS = f"""
WITH {_TRANSITIONS_CTE}
SELECT ape_before AS from_ape, code_ape AS to_ape, count(*) AS nb_moves, count(DISTINCT siret) AS nb_sirets,
       count(*) / sum(count(*)) OVER (PARTITION BY ape_before) AS share
FROM transitions WHERE ape_before <> code_ape GROUP BY ape_before, code_ape
"""

SURVIVAL_CURVE = """
WITH known AS (SELECT * FROM stored_versions WHERE valid_from <= DATE '2026-07-01'),
openings AS (SELECT siret, min(valid_from) AS opened FROM known WHERE etat = 'A' GROUP BY ALL),
lives AS (
    SELECT year(opened)::INT AS cohort, min(valid_from) FILTER (etat = 'F' AND valid_from > opened) AS closed,
           (coalesce(closed, DATE '2026-07-01') - opened) // 365 AS final_age
    FROM openings JOIN known USING (siret) WHERE year(opened) >= 2015 GROUP BY siret, opened
),
ages AS (SELECT *, unnest(range(final_age + 1))::INT AS age FROM lives),
counted AS (
    SELECT cohort, age, count(*) AS nb_at_risk, count(closed) FILTER (age = final_age) AS nb_closed
    FROM ages GROUP BY ALL
)
SELECT *, list_product(list(1 - nb_closed / nb_at_risk) OVER (PARTITION BY cohort ORDER BY age)) AS survival
FROM counted
"""

NOMENCLATURE_CROSSWALK = f"""
WITH {_RECODINGS_CTE}
SELECT from_edition, from_ape, to_edition, first(to_ape ORDER BY times DESC, to_ape) AS to_ape,
       sum(times)::BIGINT AS nb_recodings, count(*) AS nb_targets, max(times) / sum(times) AS share
FROM recodings GROUP BY from_edition, from_ape, to_edition
"""

ACTIVITY_CODE_FAMILIES = f"""
WITH RECURSIVE {_RECODINGS_CTE},
pairs AS (
    SELECT [from_edition, from_ape] AS one, [to_edition, to_ape] AS other,
           5 * times >= sum(times) OVER (PARTITION BY from_edition, from_ape) AS linked
    FROM recodings
),
both_ways AS (SELECT * FROM pairs UNION SELECT other, one, linked FROM pairs),
reachable (code, kin) AS (
    SELECT DISTINCT one, one FROM both_ways
    UNION SELECT code, other FROM reachable JOIN both_ways ON one = kin WHERE linked
)
SELECT code[1] AS edition, code[2] AS code_ape, min(kin[1] || ':' || kin[2]) AS family, count(*) AS family_size
FROM reachable GROUP BY code
"""

FIRM_RELOCATIONS = f"WITH {_RELOCATIONS_CTE} SELECT * FROM relocations"

RELOCATION_CHAINS = f"""
WITH RECURSIVE {_RELOCATIONS_CTE},
walks (siret, final_siret, nb_moves) AS (
    SELECT siret, successor_siret, 1 FROM relocations
    UNION ALL
    SELECT walks.siret, successor_siret, nb_moves + 1 FROM walks JOIN relocations ON relocations.siret = final_siret
)
SELECT walks.*, coalesce(state = 'A', false) AS still_active FROM walks JOIN stock ON stock.siret = final_siret
WHERE final_siret NOT IN (SELECT siret FROM relocations)
"""

SHARED_ADDRESS_GROUPS = """
WITH RECURSIVE
premises AS (
    SELECT DISTINCT siren,
           [upper(replace(trim(part, ' '), 'ß', 'SS')) FOR part IN
            [codeCommuneEtablissement, numeroVoieEtablissement, typeVoieEtablissement, libelleVoieEtablissement]
            IF upper(trim(part, ' ')) NOT IN ('', '[ND]')] AS address
    FROM stock_etablissement WHERE statutDiffusionEtablissement = 'O' AND siren IS NOT NULL
),
tenants AS (SELECT * FROM premises WHERE len(address) = 4),
labels (siren, group_siren) USING KEY (siren) AS (
    SELECT DISTINCT siren, siren FROM premises
    UNION ALL
    SELECT siren, min(offered)
    FROM (SELECT address, min(group_siren) AS offered FROM labels JOIN tenants USING (siren) GROUP BY address)
    JOIN tenants USING (address) JOIN recurring.labels held USING (siren)
    WHERE offered < held.group_siren GROUP BY siren
)
SELECT *, count(*) OVER (PARTITION BY group_siren) AS group_size FROM labels
"""

HEAD_OFFICE_DEPENDENCE = """
WITH sites AS (
    SELECT siret, siren, etablissementSiege AS is_head, etatAdministratifEtablissement AS state,
           coalesce(codeCommuneEtablissement[:2], '99') AS code_departement
    FROM stock_etablissement WHERE statutDiffusionEtablissement = 'O'
),
heads AS (SELECT siren, arg_min(code_departement, siret) AS seat FROM sites WHERE is_head GROUP BY siren)
SELECT code_departement, coalesce(seat, 'none') AS head_departement, count(*) AS nb_active,
       count(DISTINCT siren) AS nb_firms, count(*) / sum(count(*)) OVER (PARTITION BY code_departement) AS share
FROM sites LEFT JOIN heads USING (siren) WHERE state = 'A' GROUP BY code_departement, head_departement
"""
