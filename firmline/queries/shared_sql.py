"""SQL fragments shared by multiple queries. Table names match the file names in the data folder."""

from firmline.model.codes import BANDS, REGIONS

IN_CALENDAR = "BETWEEN DATE '1900-01-01' AND DATE '2026-07-01'"
IS_ACTIVE = "is_current AND etat = 'A'"
VALID_IN_2020 = "valid_from <= DATE '2020-01-01' AND (valid_to IS NULL OR valid_to > DATE '2020-01-01')"
ACTIVE_IN_2020 = f"etat = 'A' AND {VALID_IN_2020}"
REGION_DEPARTMENTS = str(REGIONS["ARA"])
FACT_COLUMNS = "siret, valid_from, valid_to, is_current, code_commune, code_ape, code_tranche, etat"

BANDS_CTE = "bands (code_tranche, label, low, high) AS (VALUES {})".format(
    ", ".join(
        str((code, *band)).replace("None", "NULL") for code, band in BANDS.items()
    )
)

# Source tables with short column aliases.
SOURCES_CTE = """
stock AS (
    SELECT siret, siren, statutDiffusionEtablissement AS diffusion, codeCommuneEtablissement AS commune,
           libelleCommuneEtablissement AS label, trancheEffectifsEtablissement AS band,
           etatAdministratifEtablissement AS state, activitePrincipaleEtablissement AS activity,
           dateCreationEtablissement AS created, dateDebut AS first_day
    FROM stock_etablissement
),
sites AS (
    SELECT siret, commune, label, coalesce(commune, '99999') AS code_commune, coalesce(band, '99') AS code_tranche,
           coalesce(commune[:2], '99') AS code_departement
    FROM stock WHERE diffusion = 'O'
),
history AS (
    SELECT siret, dateDebut AS first_day, dateFin AS last_day, etatAdministratifEtablissement AS state,
           activitePrincipaleEtablissement AS activity, nomenclatureActivitePrincipaleEtablissement AS edition,
           caractereEmployeurEtablissement AS employeur,
           if(state = 'F', 'F', 'A') AS etat, coalesce(activity, '00000') AS code_ape
    FROM stock_historique
),
updates AS (
    SELECT DISTINCT update_id, declared_at, delivery_date, siret, dateDebut AS first_day,
           if(etatAdministratifEtablissement = 'F', 'F', 'A') AS etat,
           coalesce(activitePrincipaleEtablissement, '00000') AS code_ape
    FROM period_updates
)"""

# `kept`: periods of publishable establishments, deduplicated by SIRET and start date.
VALID_PERIODS_CTE = f"""{SOURCES_CTE},
loadable AS (SELECT * FROM history JOIN sites USING (siret) WHERE first_day {IN_CALENDAR}),
kept AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (
        PARTITION BY siret, first_day
        ORDER BY last_day DESC NULLS FIRST, code_ape DESC, etat DESC, edition DESC NULLS LAST
    ) = 1
)"""

# `versions`: the fact table produced by a full rebuild at national scope.
VERSIONS_CTE = f"""{VALID_PERIODS_CTE},
openings AS (
    SELECT *, lead(first_day) OVER timeline AS next_period FROM kept
    WINDOW timeline AS (PARTITION BY siret ORDER BY first_day)
    QUALIFY [code_ape, etat] IS DISTINCT FROM lag([code_ape, etat]) OVER timeline
),
versions AS (
    SELECT *, first_day AS valid_from, lead(first_day) OVER (PARTITION BY siret ORDER BY first_day) AS valid_to,
           valid_to IS NULL AS is_current
    FROM openings
)"""

# `declared`: the union of the deduplicated periods and the valid updates.
DECLARED_PERIODS_CTE = f"""{VALID_PERIODS_CTE},
declared AS (
    SELECT siret, first_day, code_ape, etat FROM kept
    UNION ALL BY NAME SELECT * FROM updates SEMI JOIN sites USING (siret) WHERE first_day {IN_CALENDAR}
)"""
