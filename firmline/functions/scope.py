"""Geographic scope of a job."""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmline.model.codes import REGIONS

DEPARTMENT_PATTERN = "[0-9][0-9]|2A|2B"


@dataclass(frozen=True)
class Scope:
    """A set of departments to filter on. An empty set means the whole country."""

    name: str
    departments: tuple[str, ...] = ()

    @classmethod
    def of(cls, *codes: str | None) -> "Scope":
        """The scope made of these department codes and region names, in any case. None at all is the country."""
        names = [code.upper() for code in codes if code]
        departments = set()
        for name in names:
            if name not in REGIONS and not re.fullmatch(DEPARTMENT_PATTERN, name):
                raise ValueError(
                    f"{name!r} is neither a two-character department code nor one of {sorted(REGIONS)}"
                )
            departments.update(REGIONS.get(name, [name]))
        return cls(",".join(names) or "all", tuple(sorted(departments)))

    def contains(self, commune_col: str) -> Column:
        """Check whether the commune is in scope. A null commune only matches the national scope.

        Uses `startswith` because it is pushed down to the Parquet scan, unlike a substring predicate.
        """
        if not self.departments:
            return F.lit(True)
        return reduce(
            operator.or_,
            (F.col(commune_col).startswith(code) for code in self.departments),
        )


NATIONAL_SCOPE = Scope.of()
