"""Map raw register values to warehouse codes and labels.

Placeholders only replace nulls. Strings are never trimmed or case-folded, so malformed codes remain visible.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmline.model import codes
from firmline.model.register import ACTIVITY, BAND, COMMUNE, DIFFUSION, STATE


def is_public() -> Column:
    """Check whether a stock row is publishable. An unknown status is treated as restricted."""
    return F.col(DIFFUSION).eqNullSafe(codes.PUBLISHABLE)


def state_code(state: str = STATE) -> Column:
    """Return `F` for a closed establishment and `A` for any other state, including unknown ones."""
    return F.when(F.col(state) == codes.CLOSED, codes.CLOSED).otherwise(codes.ACTIVE)


def activity_code(activity: Column | str = ACTIVITY) -> Column:
    """Return the activity code, or `UNKNOWN_ACTIVITY` if null."""
    return F.coalesce(activity, F.lit(codes.UNKNOWN_ACTIVITY))


def commune_code(commune: Column | str = COMMUNE) -> Column:
    """Return the commune code, or `UNKNOWN_COMMUNE` if null."""
    return F.coalesce(commune, F.lit(codes.UNKNOWN_COMMUNE))


def band_code(band: Column | str = BAND) -> Column:
    """Return the headcount band code, or `UNKNOWN_BAND` if null."""
    return F.coalesce(band, F.lit(codes.UNKNOWN_BAND))


def department_of(commune: Column | str) -> Column:
    """Return the department (the first two characters of the commune code), or `UNKNOWN_DEPARTMENT` if null."""
    return F.coalesce(F.substring(commune, 1, 2), F.lit(codes.UNKNOWN_DEPARTMENT))


def region_of(department: Column | str) -> Column:
    """Map a department to its region name, defaulting to `other`."""
    regions = {
        code: name
        for name, departments in codes.REGIONS.items()
        for code in departments
    }
    return F.coalesce(decode(department, regions), F.lit("other"))


def division_of(activity: Column | str) -> Column:
    """Return the sector division (the first two characters of the activity code)."""
    return F.substring(activity, 1, 2)


def firm_of(siret: Column | str = "siret") -> Column:
    """Return the firm's SIREN (the first nine characters of the establishment's SIRET)."""
    return F.substring(siret, 1, 9)


def band_label(band: Column | str) -> Column:
    """Return the band's label, or `UNKNOWN_LABEL` for an unknown band."""
    labels = {code: band_spec.label for code, band_spec in codes.BANDS.items()}
    return F.coalesce(decode(band, labels), F.lit(codes.UNKNOWN_LABEL))


def band_lower_bound(band: Column | str) -> Column:
    """Return the band's minimum headcount, or null if undefined."""
    return decode(
        band, {code: band_spec.low for code, band_spec in codes.BANDS.items()}, "int"
    )


def band_upper_bound(band: Column | str) -> Column:
    """Return the band's maximum headcount, or null if undefined."""
    return decode(
        band, {code: band_spec.high for code, band_spec in codes.BANDS.items()}, "int"
    )


def decode(
    code: Column | str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a code in a small mapping, returning null if absent. The mapping is one literal in the query plan."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>"), code
    )
