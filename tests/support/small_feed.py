"""A test feed small enough to verify by hand. Its retailers, products and files are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfwise.columns import CHAIN_NAME, DESCRIPTION, EAN, LIST_PRICE
from shelfwise.plans.literals import literal_table
from shelfwise.sources.schemas import SCHEMAS
from tests.support.tables import to_decimal, make_zip

MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)

RETAILER_ROWS = [
    ("1", "1", "Alfa"),
    ("1", "2", "Alfa Mini"),
    ("2", "1", "Beta"),
    ("2", "1", "Beta"),
    ("3", "1", "Beta"),
    ("4", "1", None),
    ("5", "1", "Gamma"),
]
PRICE_ROWS = [
    ("A", "1", "1", "1", "100.00", "LECHE ENTERA 1L"),
    ("A", "1", "1", "2", "90.50", "LECHE ENTERA 1L"),
    ("B", "1", "1", "1", "50.25", "AZÚCAR 1KG"),
    ("B", "1", "1", "2", "60.00", "AZÚCAR 1KG"),
    ("A", "1", "2", "1", "80.00", "LECHE ENTERA 1L"),
    ("B", "1", "2", "1", "0", "AZÚCAR 1KG"),
    ("A", "2", "1", "1", "95.00", "Leche Entera 1L"),
    ("A", "2", "1", "2", "97.00", "LECHE ENTERA 1L"),
    ("B", "3", "1", "1", "40.005", "AZUCAR 1KG"),
    ("A", "4", "1", "1", "100.75", "LECHE ENTERA 1L"),
    ("B", "4", "1", "1", "40.00", "AZÚCAR 1KG"),
    ("A", "5", "1", "1", "-5", "LECHE ENTERA 1L"),
    ("B", "5", "1", "1", None, "AZÚCAR 1KG"),
    ("A", "9", "9", "1", "1.00", "LECHE ENTERA 1L"),
    ("A", None, "1", "1", "2.00", "LECHE ENTERA 1L"),
    (None, "1", "1", "1", "10.00", "LECHE SUELTA"),
    ("C", "1", "1", "1", "30.00", "CACAO 70% 100G"),
    ("D", "9", "9", "1", None, "MANI C\\SAL 70 G"),
]

RETAILER_FILE = (
    "id_comercio|id_bandera|comercio_bandera_nombre|comercio_cuit\n1.0|1|Alfa|30-1\n"
)
STORES_FILE = "id_comercio|id_bandera|id_sucursal|sucursales_numero\n1|1|007|450.0\n"
PRICES_HEADER = f"id_comercio|id_bandera|id_sucursal|{EAN}|{LIST_PRICE}|{DESCRIPTION}\n"
PRICES_FILE = PRICES_HEADER + "1|1|007|0012.0|10.5|leche\n1|1|007|34|20|yerba\n"


def make_retailers_df(spark: SparkSession) -> DataFrame:
    return literal_table(
        spark,
        RETAILER_ROWS,
        f"id_comercio string, id_bandera string, {CHAIN_NAME} string",
    )


def make_prices_df(spark: SparkSession) -> DataFrame:
    key_schema = (
        f"{EAN} string, id_comercio string, id_bandera string, id_sucursal string"
    )
    rows = [
        (*key, to_decimal(price), description)
        for *key, price, description in PRICE_ROWS
    ]
    return literal_table(
        spark, rows, f"{key_schema}, {LIST_PRICE} decimal(18,4), {DESCRIPTION} string"
    )


def bundle(**overrides: str | bytes | None) -> bytes:
    """Build a bundle ZIP from valid default files and the given overrides; ``None`` omits a file."""
    defaults = {
        "comercio": RETAILER_FILE,
        "sucursales": STORES_FILE,
        "productos": PRICES_FILE,
    }
    return make_zip(
        [
            (f"{name}.csv", content)
            for name, content in (defaults | overrides).items()
            if content is not None
        ]
    )


def archive(*bundles: bytes) -> bytes:
    return make_zip(
        [
            (f"comercio-{position}.zip", content)
            for position, content in enumerate(bundles, 1)
        ]
    )


def make_downloads_df(
    spark: SparkSession, contents: dict[int, tuple[date, bytes]]
) -> DataFrame:
    """Build a downloads DataFrame from ``{archive_id: (feed_date, content)}``."""
    landed_at = datetime(2025, 4, 9, tzinfo=UTC)
    rows = [
        (archive_id, "precios.zip", feed_date, landed_at, content)
        for archive_id, (feed_date, content) in contents.items()
    ]
    return literal_table(spark, rows, SCHEMAS["feed_archives"])


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write files under ``folder``, creating directories as needed, and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_files_recursively(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
