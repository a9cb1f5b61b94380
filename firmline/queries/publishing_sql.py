"""DuckDB SQL equivalents of the queries in `publishing`."""

from firmline.queries.analyses_sql import (
    MOST_VERSIONED,
    SECTOR_EVOLUTION,
    TOP_COMMUNES,
    TOP_SECTORS,
)
from firmline.queries.loading_sql import REFRESH_WAREHOUSE
from firmline.queries.shared_sql import IS_ACTIVE, SOURCES_CTE

EXPORT_CAMEL_CASE = """
SELECT siret, valid_from AS validFrom, valid_to AS validTo, is_current AS isCurrent, code_commune AS codeCommune,
       code_ape AS codeApe, code_tranche AS codeTranche, etat
FROM stored_versions
"""

EXTRACT_PUBLIC_STOCK = """
SELECT siret, siren, codeCommuneEtablissement, libelleCommuneEtablissement, trancheEffectifsEtablissement,
       anneeEffectifsEtablissement, etablissementSiege, etatAdministratifEtablissement, activitePrincipaleEtablissement
FROM stock_etablissement WHERE statutDiffusionEtablissement = 'O' AND codeCommuneEtablissement LIKE '69%'
"""

EXTRACT_SCOPE_HISTORY = """
SELECT siret, dateDebut::TEXT AS dateDebut, dateFin::TEXT AS dateFin,
       etatAdministratifEtablissement, activitePrincipaleEtablissement
FROM stock_historique
WHERE siret IN (SELECT siret FROM stock_etablissement WHERE codeCommuneEtablissement LIKE '01%')
"""

PREVIEW_SCOPE = f"""
WITH {SOURCES_CTE}
SELECT (row_number() OVER (ORDER BY siret))::INT AS rang, siret, label AS libelle_commune, activity AS code_ape
FROM stock WHERE diffusion = 'O' AND commune LIKE '69%' QUALIFY rang <= 20
"""

PUBLISH_SERVING_VIEWS = f"""
SELECT siret, valid_from, code_commune, libelle_commune, code_departement, code_ape, nomenclature,
       code_tranche, libelle AS libelle_tranche
FROM stored_versions
LEFT JOIN stored_communes USING (code_commune)
LEFT JOIN stored_activities USING (code_ape)
LEFT JOIN stored_bands USING (code_tranche)
WHERE {IS_ACTIVE}
"""

PUBLISH_TO_DATABASE = """
WITH names (table_name) AS (
    VALUES ('fait_etablissement_version'), ('dim_commune'), ('dim_activite'), ('dim_tranche_effectifs')
),
published (table_name, texts, other_nulls) AS (
    SELECT 'fait_etablissement_version', [siret, code_commune, code_ape, code_tranche, etat],
           (valid_from IS NULL)::INT + (valid_to IS NULL)::INT + (is_current IS NULL)::INT
    FROM stored_versions
    UNION ALL SELECT 'dim_commune', [code_commune, libelle_commune, code_departement], 0 FROM stored_communes
    UNION ALL SELECT 'dim_activite', [code_ape, nomenclature], 0 FROM stored_activities
    UNION ALL SELECT 'dim_tranche_effectifs', [code_tranche, libelle], 0 FROM stored_bands
)
SELECT table_name, count(texts) AS nb_rows, count(DISTINCT texts[1]) AS nb_keys,
       coalesce(sum(len(texts) - list_count(texts) + other_nulls), 0)::BIGINT AS nb_nulls,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS nb_chars
FROM names LEFT JOIN published USING (table_name) GROUP BY ALL
"""

ANALYSIS_REPORT = f"""
SELECT 'totals' AS section, 'nb_actifs' AS item, count(*) AS figure FROM stored_versions WHERE {IS_ACTIVE}
UNION ALL SELECT 'totals', 'total_rows', count(*) FROM stored_versions
UNION ALL SELECT 'totals', 'null_valid_to', count(*) FROM stored_versions WHERE valid_to IS NULL
UNION ALL SELECT 'sectors', code_ape, nb_etablissements FROM ({TOP_SECTORS})
UNION ALL SELECT 'communes', libelle_commune, nb_etablissements FROM ({TOP_COMMUNES})
UNION ALL (SELECT 'gains', code_ape, evolution FROM ({SECTOR_EVOLUTION}) ORDER BY evolution DESC, code_ape LIMIT 10)
UNION ALL (SELECT 'losses', code_ape, evolution FROM ({SECTOR_EVOLUTION}) ORDER BY evolution, code_ape LIMIT 10)
UNION ALL SELECT 'versions', siret, nb_versions FROM ({MOST_VERSIONED})
"""

SERVE_WAREHOUSE_BY_NAME = f"""
WITH refreshed AS MATERIALIZED ({REFRESH_WAREHOUSE}),
facts AS (
    SELECT 'published' AS stage, siret, is_current, etat FROM stored_versions
    UNION ALL SELECT 'refreshed', siret, is_current, etat FROM refreshed
    UNION ALL SELECT 'purged', siret, is_current, etat FROM refreshed
              WHERE siret IN (SELECT siret FROM stock_etablissement WHERE statutDiffusionEtablissement = 'O')
    UNION ALL SELECT unnest(['published', 'refreshed', 'purged']), NULL, true, 'A'
),
served AS (
    SELECT stage, 'fait_etablissement_version' AS object_name, siret FROM facts
    UNION ALL SELECT stage, 'v_etablissement_courant', siret FROM facts WHERE is_current
    UNION ALL SELECT stage, 'v_etablissement_actif', siret FROM facts WHERE {IS_ACTIVE}
)
SELECT stage, object_name, count(siret) AS nb_rows, count(DISTINCT siret) AS nb_sirets FROM served GROUP BY ALL
"""
