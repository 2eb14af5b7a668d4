"""Small input tables for tests. All rows and file corruptions are synthetic."""

import io
import random
import warnings
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.queries.defaults import STAPLE_EANS
from shelfwise.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}

RETAILER_IDS = ["1", "1", "1.0", "2", "2.0", "3", "4", "5", "9"] * 2 + [
    "1.0.0",
    "nan",
    "nan.0",
    None,
    "",
    "1.0\n",
]
BANNER_IDS = ["1", "1", "1.0", "2"] * 4 + ["nan", None]
STORE_IDS = ["7", "7.0", "0007", "10"] * 3 + ["nan", None]
EANS = [
    *STAPLE_EANS[:3] * 5,
    *STAPLE_EANS,
    STAPLE_EANS[0] + ".0",
    STAPLE_EANS[1] + ".0.0",
    STAPLE_EANS[2] + " ",
    "0" + STAPLE_EANS[3],
]
EANS += [
    "96385074",
    "96385075",
    "036000291452",
    "0",
    "0.0",
    "",
    "nan",
    None,
    "٢٠٠٠٠٠٠٠",
    STAPLE_EANS[4] + "\n",
]
PRICES = [
    "10",
    "10",
    "10.005",
    "10.0049",
    "12.5",
    "12.5",
    "19.99",
    "20",
    "25",
    "31.25",
    "100",
    "125",
    "1",
    "1250",
]
PRICES += ["0.0001", "0", "-5", None]
HUGE_PRICES = ["99999999999999.9999", "99999999999999.9997"]
DESCRIPTIONS = [
    "LECHE ENTERA 1L",
    "Leche Entera Sol 1 lt",
    "leche  entera 2,25 LTS x 6 un",
    "leche\N{NO-BREAK SPACE}entera 1\N{NO-BREAK SPACE}l",
    "entera leche\n500 ML",
    "CAFÉ MOLIDO 250G",
    "cafe\N{COMBINING ACUTE ACCENT} molido 0 g",
    "Café molido 1.5.5 kg 12x500g",
    "yerba mate 1 k",
    "YERBA MATE \N{SHOPPING TROLLEY} 500 grs.",
    "\N{FULLWIDTH LATIN SMALL LETTER Y}erba mate",
    "\N{SHOPPING TROLLEY} yerba mate",
    "CACAO 70% 100G",
    "MANI C\\SAL 70 G",
    'queso "2_en_1" | (a+b) [x] $^',
    "supercalifragilisticoespialidoso " * 20 + "1 u",
    "",
    "  ",
    "\t",
    None,
]
BRANDS = ["SOL", "Sol ", "sol", "LUNA", "S/D", " s/d", "", " ", None]
SEARCHES = [
    "leche entera",
    " LECHE\t",
    "\N{EM SPACE}café\N{NO-BREAK SPACE}",
    "cafe",
    "entera leche",
    "l_che%1",
    "%",
]
SEARCHES += [
    "_",
    "%_%_%",
    "70%",
    "c\\sal",
    "\\",
    "2_en_1",
    "(a+b) [x] $^",
    "e",
    "1l",
    "mate",
    "leche_500",
    "lehce",
]
SEARCHES += [
    "yerva mat",
    "zzzzzz",
    "supercalifrajilisticoespialidos",
    "mate _ 500",
    "",
    "  ",
    None,
    "%a%e%i%o%s%u%q",
]


def column_names(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_zip(
    entries: list[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP file from the entries, preserving their order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def to_decimal(value: str | float | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def _random_retailer_row(rng: random.Random) -> tuple:
    chain = rng.choice(
        [
            "Alfa",
            "Alfa",
            "alfa",
            "Beta",
            "Ñu",
            "\N{SHOPPING TROLLEY}",
            "\N{FULLWIDTH TILDE}",
            "",
            None,
        ]
    )
    return (
        rng.choice(RETAILER_IDS),
        rng.choice(BANNER_IDS),
        chain,
        rng.choice(["Alfa S.A.", None]),
        None,
    )


def _random_store_row(rng: random.Random) -> tuple:
    store_type = rng.choice(["Hiper", " hiper ", "EXPRÉS", "", " ", None])
    details = (
        rng.choice(["Centro", "centro", None]),
        store_type,
        rng.choice(["Sur", None]),
    )
    details += (rng.choice(["450.0", "S/N", None]),)
    return (
        rng.choice(RETAILER_IDS),
        rng.choice(BANNER_IDS),
        rng.choice(STORE_IDS),
        *details,
    )


def _random_price_row(rng: random.Random) -> tuple:
    store_key = rng.choice(RETAILER_IDS), rng.choice(BANNER_IDS), rng.choice(STORE_IDS)
    product_code = rng.choice(
        [str(rng.randrange(300)), f"{rng.randrange(300)}.0", "nan", None]
    )
    ean, price = (
        (rng.choice(EANS), rng.choice(PRICES))
        if rng.random() < 0.98
        else ("dear", rng.choice(HUGE_PRICES))
    )
    other_prices = [to_decimal(rng.choice(PRICES + [None] * 10)) for _ in range(3)]
    return (
        *store_key,
        ean,
        product_code,
        rng.choice(DESCRIPTIONS),
        rng.choice(BRANDS),
        to_decimal(price),
        *other_prices,
    )


def _format_csv_field(rng: random.Random, value) -> str:
    if value is None:
        return rng.choice(["", '""', "NA", '"null"', "#N/A N/A"])
    if isinstance(value, Decimal) and rng.random() < 0.3:
        return rng.choice(
            [
                f" {value} ",
                f"{value}e-1",
                "12,5",
                "$ 1450",
                "1e20",
                ".5",
                "7.",
                "+3.00005",
                "\t4",
            ]
        )
    text = str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if "|" in text or "\n" in text or rng.random() < 0.1
        else text
    )


def _random_feed_text(rng: random.Random, table: str, corruption_rate: float) -> str:
    make_row = {
        "comercios": _random_retailer_row,
        "sucursales": _random_store_row,
        "precios": _random_price_row,
    }[table]
    columns = column_names(table) + rng.sample(
        ["extra", "a.b`c", "row_no", "", "id_zona", "load"], rng.randrange(3)
    )
    column_order = rng.sample(range(len(columns)), len(columns) - (rng.random() < 0.2))
    lines = [
        [
            rng.choice([columns[i], f" {columns[i].upper()}\t", f'"{columns[i]}"'])
            for i in column_order
        ]
    ]
    for _ in range(rng.choice([0, 1, 8, 40, 40])):
        row = make_row(rng) + ("5.0", "lone\rreturn")
        lines += [[_format_csv_field(rng, row[i]) for i in column_order]] + [[]] * (
            rng.random() < 0.1
        )
    lines += [["Última actualización: ayer"]] * (rng.random() < 0.3)
    if rng.random() < corruption_rate:
        with_duplicate_column = [lines[0] + [lines[0][0].upper()], *lines[1:]]
        lines = rng.choice(
            [
                [[]],
                with_duplicate_column,
                lines + [["x"] * 20],
                lines + [['"never closed']],
            ]
        )
    line_sep = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_sep.join(map("|".join, lines))
        + rng.choice(["", line_sep, line_sep * 2])
    )


def _random_bundle(rng: random.Random) -> bytes:
    filenames = {
        "comercios": ["comercio.csv", "comercio-1/COMERCIO.CSV"],
        "sucursales": ["sucursales.csv", "comercio_sucursales.csv"],
        "precios": ["productos.csv", "comercio-1/Productos.txt"],
    }
    included_tables = (table for table in filenames if rng.random() < 0.9)
    members = [
        (rng.choice(filenames[table]), _random_feed_text(rng, table, 0.04).encode())
        for table in included_tables
    ]
    if members and rng.random() < 0.08:
        members[-1] = members[-1][0], members[-1][1] + b"\ncaf\xe9"
    rng.shuffle(members)
    extras = [
        ("comercio-1/", b""),
        ("leeme.txt", b"hola"),
        ("productos.csv", b"a|b\n1|2"),
        ("extra.zip", make_zip([])),
    ]
    extras.append(
        ("productos_del_comercio.csv", b"id_comercio|productos_ean\n1.0|5.0\n")
    )
    zip_bytes = make_zip(members + rng.sample(extras, rng.randrange(3)))
    return zip_bytes[:-30] if rng.random() < 0.04 else zip_bytes


def _random_archive(rng: random.Random) -> bytes:
    names = [
        "x/envio_comercio-1.zip",
        "comercio-01.zip",
        "x/envio_comercio-2.zip",
        "otro.zip",
        "comercio-3.ZIP",
    ]
    return make_zip(
        [("x/", b"")]
        + [
            (rng.choice(names), _random_bundle(rng))
            for _ in range(rng.choice([1, 2, 2, 3]))
        ]
    )


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables from small pools of edge-case values to cover combinations of ties, duplicates and nulls."""
    rng = random.Random(seed)

    def random_timestamp(day: date, window_hours: int) -> datetime:
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            hours=rng.randrange(0, window_hours, 6)
        )

    def random_march_date() -> date:
        return date(2025, 3, rng.choice([14, 15, 16, 17, 19, 20, 21, 22, 23, 24, 25]))

    contents = [_random_archive(rng) for _ in range(30)]
    contents += [
        b"",
        b"",
        b"<html>",
        contents[0],
        contents[0],
        contents[1][:200],
        make_zip([]),
    ]
    contents.append(
        make_zip(
            [
                (
                    "comercio-1.zip",
                    make_zip([("comercio.csv", "ID_COMERCIO|id_comercio\n1|1|1")]),
                )
            ]
        )
    )
    feed_dates = [date(2025, 4, rng.choice([3, 4, 6, 7])) for _ in range(30)] + [
        date(2025, 4, day) for day in range(2, 10)
    ]
    archives = [
        (
            archive_id,
            rng.choice(["precios_jueves.zip", "PRECIOS_JUEVES.zip"]),
            day,
            random_timestamp(day, 72),
            content,
        )
        for archive_id, (day, content) in enumerate(zip(feed_dates, contents))
    ]
    paths = {
        "precios": "comercio-1/PRODUCTOS.csv",
        "sucursales": "a/comercio_sucursales.csv",
        "comercios": "comercio",
    }
    files = [
        (
            file_id,
            paths[table],
            random_timestamp(date(2025, 4, 1), 24),
            _random_feed_text(rng, table, 0.2),
        )
        for file_id, table in enumerate(rng.choices(list(paths), k=40))
    ]
    history = []
    for row_id in rng.sample(range(10_000), 4000):
        day, row = random_march_date(), _random_price_row(rng)
        history.append(
            (
                row_id,
                day,
                random_timestamp(day, rng.choice([24, 24, 120])),
                *row[:4],
                row[7],
                row[9],
            )
        )
    ean_pool = [*STAPLE_EANS, "96385074", "96385075", "036000291452", "0", "", "dear"]
    basket_eans = [rng.sample(ean_pool, rng.randrange(1, 9)) for _ in range(150)]
    basket_eans += [
        None,
        [],
        [None],
        ["0", "0"],
        ["0", None],
        ["unknown"],
        ["0", "unknown"],
        [STAPLE_EANS[0] + ".0"],
        ean_pool,
    ]
    baskets = [
        (basket_id, random_timestamp(random_march_date(), 24), eans)
        for basket_id, eans in enumerate(basket_eans)
    ]
    limits = [None, None, 1, 3, 12, 0, -1]
    return {
        "feed_archives": archives,
        "feed_files": files,
        "comercios": [_random_retailer_row(rng) for _ in range(22)]
        + [("5", "1", None), ("9", "2", "Rara")],
        "sucursales": [_random_store_row(rng) for _ in range(50)],
        "precios": [_random_price_row(rng) for _ in range(900)],
        "price_history": history,
        "baskets": baskets + rng.choices(baskets, k=30),
        "searches": [
            (
                n,
                random_timestamp(random_march_date(), 24),
                rng.choice(SEARCHES),
                rng.choice(limits),
            )
            for n in range(300)
        ],
        "listing_history": _random_weekly_rows(rng),
    }


def _random_weekly_rows(rng: random.Random) -> list[tuple]:
    sizes = [
        "1,1 L",
        "1100 cc",
        "1.10000000000000001 l",
        "900ml",
        "0.9 kg",
        "900 G",
        "2 u 1 k",
        "0 l",
        "grande",
        None,
    ]
    rows = []
    for week in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10):
        day = date(2024, 11, 4) + timedelta(weeks=week)
        for retailer_id in ("1", "2.0", "3", "nan"):
            price_factor = rng.choice([1, 1, 1, 2, 100])
            for _ in range(rng.choice([0, 3, 25, 25])):
                listing_key = (
                    retailer_id,
                    "1",
                    rng.choice(STORE_IDS),
                    rng.choice(STAPLE_EANS[:3]),
                )
                received_at = datetime(2025, 2, rng.choice([1, 2]), tzinfo=UTC)
                price = to_decimal(rng.choice([10, 10, 10, 10, 19, 0]) * price_factor)
                rows.append(
                    (
                        len(rows),
                        day,
                        received_at,
                        *listing_key,
                        rng.choice(sizes),
                        price,
                    )
                )
    return rows
