"""Constants: calendar bounds, sentinels for missing values, headcount bands and regions."""

from datetime import date
from typing import NamedTuple

# The warehouse's date dimension spans from this date to the run date.
CALENDAR_START = date(1900, 1, 1)
# Period end dates after this date are treated as data entry errors.
LATEST_PLAUSIBLE_END = date(2100, 1, 1)
# Yearly aggregates are restricted to this range so that mistyped dates don't produce spurious years.
PLAUSIBLE_YEARS = range(2015, 2027)

# Establishment states, and the diffusion status that permits publication.
ACTIVE = "A"
CLOSED = "F"
PUBLISHABLE = "O"

# The register's sentinels for an unreported headcount and a withheld value.
NOT_REPORTED = "NN"
WITHHELD = "[ND]"

# Sentinels that replace nulls in the warehouse.
UNKNOWN_ACTIVITY = "00000"
UNKNOWN_COMMUNE = "99999"
UNKNOWN_DEPARTMENT = "99"
UNKNOWN_BAND = "99"
UNKNOWN_EDITION = "Inconnu"
UNKNOWN_LABEL = "Inconnu / Non renseigné"

# Editions of the activity classification, oldest first.
EDITIONS = ("NAP", "NAF1993", "NAFRev1", "NAFRev2")

# Department codes for each region that can be used as a scope.
REGIONS = {
    "ARA": ("01", "03", "07", "15", "26", "38", "42", "43", "63", "69", "73", "74")
}


class Band(NamedTuple):
    """A headcount band's label and its minimum and maximum employee counts."""

    label: str
    low: int | None
    high: int | None


# The register's headcount bands. The last is open-ended, so its lower bound is used for both bounds.
BANDS = {
    "NN": Band("non renseigné", None, None),
    "00": Band("0 salarié", 0, 0),
    "01": Band("1-2", 1, 2),
    "02": Band("3-5", 3, 5),
    "03": Band("6-9", 6, 9),
    "11": Band("10-19", 10, 19),
    "12": Band("20-49", 20, 49),
    "21": Band("50-99", 50, 99),
    "22": Band("100-199", 100, 199),
    "31": Band("200-249", 200, 249),
    "32": Band("250-499", 250, 499),
    "41": Band("500-999", 500, 999),
    "42": Band("1000-1999", 1000, 1999),
    "51": Band("2000-4999", 2000, 4999),
    "52": Band("5000-9999", 5000, 9999),
    "53": Band("10000+", 10000, 10000),
}
