"""Column names and schemas for the register's source files.

Each schema lists the columns that the jobs require. Files may contain additional columns.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIFFUSION = "statutDiffusionEtablissement"
STATE = "etatAdministratifEtablissement"
ACTIVITY = "activitePrincipaleEtablissement"
EDITION = "nomenclatureActivitePrincipaleEtablissement"
EMPLOYER = "caractereEmployeurEtablissement"
COMMUNE = "codeCommuneEtablissement"
COMMUNE_LABEL = "libelleCommuneEtablissement"
BAND = "trancheEffectifsEtablissement"
BAND_YEAR = "anneeEffectifsEtablissement"
HEAD_OFFICE = "etablissementSiege"
CREATED = "dateCreationEtablissement"
START = "dateDebut"
END = "dateFin"
USUAL_NAME = "denominationUsuelleEtablissement"

STATE_CHANGED = "changementEtatAdministratifEtablissement"
ACTIVITY_CHANGED = "changementActivitePrincipaleEtablissement"
EMPLOYER_CHANGED = "changementCaractereEmployeurEtablissement"

# Sole traders often trade under their own name, so these columns are personal data (PII).
NAME_COLUMNS = (
    USUAL_NAME,
    "enseigne1Etablissement",
    "enseigne2Etablissement",
    "enseigne3Etablissement",
)
ADDRESS_COLUMNS = (
    COMMUNE,
    "numeroVoieEtablissement",
    "typeVoieEtablissement",
    "libelleVoieEtablissement",
)

TEXT = StringType()
DAY = DateType()
FLAG = BooleanType()
INTEGER = IntegerType()
IDENTIFIER = LongType()
MOMENT = TimestampNTZType()


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Current snapshot, one row per establishment. The only source of commune, band and diffusion status.
STOCK_SCHEMA = build_schema(
    {
        "siret": TEXT,
        "siren": TEXT,
        DIFFUSION: TEXT,
        CREATED: DAY,
        BAND: TEXT,
        BAND_YEAR: INTEGER,
        HEAD_OFFICE: FLAG,
        **dict.fromkeys(ADDRESS_COLUMNS, TEXT),
        COMMUNE_LABEL: TEXT,
        START: DAY,
        STATE: TEXT,
        ACTIVITY: TEXT,
        EDITION: TEXT,
        EMPLOYER: TEXT,
    }
)

# The subset of stock columns required by a load. Also present in archived releases.
SITE_SCHEMA = build_schema(
    dict.fromkeys(("siret", DIFFUSION, COMMUNE, COMMUNE_LABEL, BAND), TEXT)
)

# One row per establishment and period. `dateFin` is the inclusive end date, null while the period is open.
HISTORY_SCHEMA = build_schema(
    {
        "siret": TEXT,
        "siren": TEXT,
        "nic": TEXT,
        END: DAY,
        START: DAY,
        STATE: TEXT,
        STATE_CHANGED: FLAG,
        **dict.fromkeys(NAME_COLUMNS, TEXT),
        "changementEnseigneEtablissement": FLAG,
        "changementDenominationUsuelleEtablissement": FLAG,
        ACTIVITY: TEXT,
        EDITION: TEXT,
        ACTIVITY_CHANGED: FLAG,
        EMPLOYER: TEXT,
        EMPLOYER_CHANGED: FLAG,
    }
)

# Historical monthly snapshots of the stock, one row per establishment and release.
ARCHIVE_SCHEMA = build_schema(
    {
        "siret": TEXT,
        "release_date": DAY,
        **dict.fromkeys(
            (DIFFUSION, COMMUNE, COMMUNE_LABEL, BAND, STATE, ACTIVITY), TEXT
        ),
    }
)

# New, back-dated and corrected periods. Rows with the same `update_id` are duplicates.
UPDATES_SCHEMA = build_schema(
    {
        "update_id": IDENTIFIER,
        "declared_at": MOMENT,
        "delivery_date": DAY,
        "siret": TEXT,
        START: DAY,
        END: DAY,
        STATE: TEXT,
        ACTIVITY: TEXT,
        EDITION: TEXT,
    }
)

# Periods re-exported from a spreadsheet, with their values as strings.
TEXT_EXTRACT_SCHEMA = build_schema(
    {
        "line_id": IDENTIFIER,
        **dict.fromkeys(
            ("siret", START, "etat", "code_ape", "code_commune", "code_tranche"), TEXT
        ),
    }
)

# Point-in-time lookup requests for an establishment's activity on the `as_of` date.
LOOKUPS_SCHEMA = build_schema(
    {"lookup_id": IDENTIFIER, "asked_at": MOMENT, "siret": TEXT, "as_of": DAY}
)
