"""Builders for small test registers. All IDs, names and addresses are synthetic, and many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmline.model import register as r
from firmline.model import star

TABLES = {
    "stock": (
        "stock_etablissement",
        StructType(list(r.STOCK_SCHEMA)).add(r.USUAL_NAME, r.TEXT),
    ),
    "history": ("stock_historique", r.HISTORY_SCHEMA),
    "archive": ("stock_archive", r.ARCHIVE_SCHEMA),
    "updates": ("period_updates", r.UPDATES_SCHEMA),
    "lines": ("text_extract", r.TEXT_EXTRACT_SCHEMA),
    "lookups": ("activity_lookups", r.LOOKUPS_SCHEMA),
    "fact": ("stored_versions", star.FACT.schema),
    "dates": ("stored_dates", star.DIM_DATE.schema),
    "communes": ("stored_communes", star.DIM_COMMUNE.schema),
    "activities": ("stored_activities", star.DIM_ACTIVITY.schema),
    "bands": ("stored_bands", star.DIM_BAND.schema),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table][1])), path)


def write_register(output_dir: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write each table as `parts` Parquet files. Tables that are not supplied are written empty."""
    for table, (name, _) in TABLES.items():
        for part in range(parts):
            write_rows(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                table,
                tables.get(table, [])[part::parts],
            )
    return str(output_dir)


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def make_establishment(
    siret, commune="69001", band="NN", diffusion="O", label="Ville", **others
) -> dict:
    location = {r.COMMUNE: commune, r.COMMUNE_LABEL: label}
    return {
        "siret": siret,
        "siren": siret[:9],
        r.BAND: band,
        r.DIFFUSION: diffusion,
        **location,
        **others,
    }


def make_period(
    siret, start, activity="X", state="A", end=None, edition="NAFRev2", **others
) -> dict:
    dates = {r.START: day(start), r.END: day(end)}
    return {
        "siret": siret,
        **dates,
        r.ACTIVITY: activity,
        r.STATE: state,
        r.EDITION: edition,
        **others,
    }


def update(
    update_id,
    siret,
    start,
    activity="X",
    state="A",
    at="2026-03-01T12:00",
    delivery="2026-04-01",
) -> dict:
    metadata = {
        "update_id": update_id,
        "declared_at": datetime.fromisoformat(at),
        "delivery_date": day(delivery),
    }
    return make_period(siret, start, activity, state, **metadata)


def make_lookup(lookup_id, siret, as_of, at="2026-03-01T12:00") -> dict:
    return {
        "lookup_id": lookup_id,
        "asked_at": datetime.fromisoformat(at),
        "siret": siret,
        "as_of": day(as_of),
    }


def version(siret, start, end=None, activity="X", state="A", **others) -> dict:
    values = (siret, day(start), day(end), end is None, "69001", activity, "NN", state)
    return dict(zip(star.FACT.columns, values)) | others


def calendar_day(text, **others) -> dict:
    parsed_date = day(text)
    return (
        dict(
            zip(
                star.DIM_DATE.columns,
                (
                    parsed_date,
                    parsed_date.year,
                    (parsed_date.month + 2) // 3,
                    parsed_date.month,
                ),
            )
        )
        | others
    )


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate register tables that satisfy only their key constraints.

    The data is skewed: one establishment, one firm and one address account for a third of the rows. Values are sampled
    from small pools of nulls, boundary dates and malformed strings, so ties, duplicates and near matches are common.
    """
    rng = random.Random(seed)
    choice = rng.choice
    sirets = [f"{100000000 + i // 2}{i:05}" for i in range(150)] + [
        "",
        "12",
        "10000000000000 ",
    ]
    boundaries = "0001-01-01 1899-12-31 1900-01-01 2014-12-31 2015-01-01 2019-12-31 2020-01-01 2020-01-02 2025-01-01"
    edge_case_dates = [
        day(text)
        for text in f"{boundaries} 2026-06-30 2026-07-01 2026-07-02 2100-01-01 7490-01-01".split()
    ]
    states = (
        ["A"] * 5 + ["F"] * 4 + [None, "", "f", "F ", "Fermé définitivement en 2020"]
    )
    activities = [
        "10.1A",
        "10.1B",
        "10.1B",
        "20.2A",
        "20.2A",
        "9999Z",
        "00000",
        None,
        "",
        "é",
        "10.1a",
        "X" * 11,
    ]
    editions = ["NAP", "NAF1993", "NAFRev1", "NAFRev2", "NAFRev2", None, "", "A:B"]
    communes = ["69001"] * 4 + [
        "69002",
        "01001",
        "01002",
        "2A004",
        "38185",
        "99999",
        None,
        "",
        "6",
        "690010",
        "é/%=1",
    ]
    labels = ["Straße", "Élan", "élan ", "Élan", "Zed", None, ""]
    bands = ["NN", "NN", "00", "01", "12", "53", "77", "nn", "99", "", None, "TOO LONG"]
    diffusions = ["O"] * 9 + ["P", "o", None]
    flags = [True, False, None]

    def random_siret():
        return (
            sirets[0]
            if rng.random() < 1 / 3
            else choice(sirets + ["99999999900000"] * 3)
        )

    def random_date():
        return (
            choice(edge_case_dates)
            if rng.random() < 0.3
            else date(rng.randint(2014, 2026), choice([1, 2]), choice([1, 2, 3]))
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp():
        # Cover the start of DST, with gaps at or near the 30-minute and 30-day boundaries.
        offset = timedelta(
            days=30 * rng.randint(0, 3),
            minutes=30 * rng.randint(0, 6),
            microseconds=choice([0, 0, 1]),
        )
        return datetime(2026, 2, 27, 0, 30) + offset

    def random_period(siret):
        dates = {
            r.START: maybe_null(random_date()),
            r.END: choice([None, random_date()]),
        }
        return {
            "siret": siret,
            **dates,
            r.STATE: choice(states),
            r.ACTIVITY: choice(activities),
            r.EDITION: choice(editions),
        }

    def random_establishment(siret):
        row = make_establishment(
            siret, choice(communes), choice(bands), choice(diffusions), choice(labels)
        ) | random_period(siret)
        address = (
            row[r.COMMUNE],
            choice(["1", " 1", "2", "3", "[ND]", None]),
            "Rue",
            choice(["Été", "ÉTÉ ", "ETE", ""]),
        )
        row |= dict(
            zip(
                r.ADDRESS_COLUMNS,
                ("69001", "9", "rue", "Boîte") if rng.random() < 1 / 3 else address,
            )
        )
        row |= {
            "siren": maybe_null("100000000" if rng.random() < 1 / 3 else siret[:9]),
            r.CREATED: maybe_null(random_date()),
        }
        return row | {
            r.EMPLOYER: choice(["O", "N", None]),
            r.HEAD_OFFICE: choice(flags),
            r.USUAL_NAME: "Prénom Nom",
        }

    def random_history_row():
        row = random_period(maybe_null(random_siret())) | {
            r.EMPLOYER: choice(["O", "N", None])
        }
        row |= {
            column.name: choice(flags)
            for column in r.HISTORY_SCHEMA
            if column.dataType == r.FLAG
        }
        return row | {
            name: choice(["[ND]", "Prénom Nom", "  ", None]) for name in r.NAME_COLUMNS
        }

    def random_version():
        codes = choice(communes), choice(activities), choice(bands), choice(states)
        return dict(
            zip(
                star.FACT.columns,
                (
                    random_siret(),
                    random_date(),
                    choice([None, random_date()]),
                    choice(flags),
                    *codes,
                ),
            )
        )

    def random_update(update_id):
        metadata = {
            "update_id": update_id,
            "declared_at": random_timestamp(),
            "delivery_date": date(2026, 5 + update_id // 200, 1),
        }
        return random_period(maybe_null(random_siret())) | metadata

    def random_extract_line(line_number):
        malformed_dates = [
            "2021-02-30",
            "0000-01-01",
            "2018-3-7",
            "2019",
            "01/02/2020",
            "٢٠٢٠-01-01",
            "",
        ]
        raw_date = choice([str(random_date()), choice(malformed_dates)])
        padded_date = (
            choice(["", "", " ", "\t"])
            + raw_date
            + choice(["", "", "  ", "T25:61", " x\ny", "x", "\n"])
        )
        siret = choice([random_siret(), sirets[1] + "\n", "١" * 14, None])
        values = (
            line_number,
            siret,
            maybe_null(padded_date),
            choice(states),
            choice(activities),
            choice(communes),
            choice(bands),
        )
        return dict(zip(r.TEXT_EXTRACT_SCHEMA.names, values))

    def random_lookup(lookup_id):
        return dict(
            lookup_id=lookup_id,
            asked_at=random_timestamp(),
            siret=maybe_null(random_siret()),
            as_of=maybe_null(random_date()),
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40

    release_dates = [date(2026, month, 1) for month in (1, 2, 4, 5)]
    return {
        "stock": [
            random_establishment(sirets[0]) | make_establishment(sirets[0]),
            *map(random_establishment, sirets[1:]),
        ],
        "history": with_duplicates([random_history_row() for _ in range(700)]),
        "archive": [
            make_establishment(
                siret,
                choice(["69001"] * 6 + ["01001", None]),
                choice(["NN"] * 6 + ["99", None]),
                choice(diffusions),
            )
            | {
                "release_date": release_date,
                r.STATE: choice(["A"] * 6 + [None]),
                r.ACTIVITY: choice(["X"] * 6 + ["x"]),
            }
            for release_date in release_dates
            for siret in rng.sample(sirets, 130)
        ],
        "updates": with_duplicates([random_update(i) for i in range(400)]),
        "lines": [random_extract_line(i) for i in range(600)],
        "lookups": [random_lookup(i) for i in range(400)],
        "fact": with_duplicates([random_version() for _ in range(700)]),
        "dates": [
            *map(
                calendar_day,
                ["1899-12-31", "1900-01-01", "2015-01-01", "2020-01-01", "2020-01-01"],
            ),
            *(calendar_day("2020-01-02", mois=month) for month in (2, 13, None)),
        ],
        "communes": [
            dict(zip(star.DIM_COMMUNE.columns, (code, "ÉLAN", "69")))
            for code in ("69001", "69002", "00000")
        ],
        "activities": [
            {"code_ape": code, "nomenclature": "NAP"}
            for code in ("10.1B", "20.2A", "", "55.5Z")
        ],
        "bands": [{"code_tranche": code, "libelle": "ancien"} for code in ("NN", "01")],
    }
