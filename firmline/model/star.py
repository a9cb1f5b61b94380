"""The warehouse's star schema: one fact table of establishment versions and four dimension tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from firmline.model.codes import ACTIVE, CLOSED
from firmline.model.register import DAY, FLAG, INTEGER, TEXT, build_schema


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    domains: Mapping[str, tuple] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DIM_DATE = TableSpec(
    "dim_date",
    build_schema(
        {"date_id": DAY, "annee": INTEGER, "trimestre": INTEGER, "mois": INTEGER}
    ),
    key=("date_id",),
    domains={"trimestre": tuple(range(1, 5)), "mois": tuple(range(1, 13))},
)

DIM_COMMUNE = TableSpec(
    "dim_commune",
    build_schema(
        {"code_commune": TEXT, "libelle_commune": TEXT, "code_departement": TEXT}
    ),
    key=("code_commune",),
    max_lengths={"code_commune": 5, "libelle_commune": 100, "code_departement": 3},
)

DIM_ACTIVITY = TableSpec(
    "dim_activite",
    build_schema({"code_ape": TEXT, "nomenclature": TEXT}),
    key=("code_ape",),
    max_lengths={"code_ape": 10, "nomenclature": 20},
)

DIM_BAND = TableSpec(
    "dim_tranche_effectifs",
    build_schema({"code_tranche": TEXT, "libelle": TEXT}),
    key=("code_tranche",),
    max_lengths={"code_tranche": 5, "libelle": 100},
)

# SCD Type 2: a version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null while current).
FACT = TableSpec(
    "fait_etablissement_version",
    build_schema(
        {
            "siret": TEXT,
            "valid_from": DAY,
            "valid_to": DAY,
            "is_current": FLAG,
            "code_commune": TEXT,
            "code_ape": TEXT,
            "code_tranche": TEXT,
            "etat": TEXT,
        }
    ),
    key=("siret", "valid_from"),
    optional=("valid_to", "code_tranche"),
    max_lengths={
        "siret": 14,
        "code_commune": 5,
        "code_ape": 10,
        "code_tranche": 5,
        "etat": 20,
    },
    domains={"etat": (ACTIVE, CLOSED)},
)

FOREIGN_KEYS = ("valid_from", "valid_to", "code_commune", "code_ape", "code_tranche")

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("code_ape", "etat")

# Each of these dimensions joins to the fact table on a key column of the same name.
CODE_DIMENSIONS = (DIM_COMMUNE, DIM_ACTIVITY, DIM_BAND)
DIMENSIONS = (DIM_DATE, *CODE_DIMENSIONS)
STAR = (*DIMENSIONS, FACT)

CURRENT_VIEW = "v_etablissement_courant"
ACTIVE_VIEW = "v_etablissement_actif"
# Views over the fact table, mapped to their filter predicates.
VIEWS = {CURRENT_VIEW: "is_current", ACTIVE_VIEW: f"is_current AND etat = '{ACTIVE}'"}
