import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

from tillpoint.schemas import SALES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillpoint-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lake_root(tmp_path) -> str:
    return str(tmp_path / "lake")


# Nine receipt lines of two batches: multi-category tickets, an id reused
# across batches, two equal cells in one store, top-k ties and a half-cent mean.
TINY = [
    (1, 10000001, "2024-03-01 09:15:00", "TIENDA_01", "Alimentación Fresca", "Leche", 1.50, 2),
    (1, 10000001, "2024-03-01 09:15:00", "TIENDA_01", "Alimentación Fresca", "Leche", 2.00, 1),
    (1, 10000001, "2024-03-01 09:15:00", "TIENDA_01", "Bebidas", "Vino", 10.00, 3),
    (1, 10000002, "2024-03-01 23:59:00", "TIENDA_02", "Despensa", "Arroz", 0.50, 6),
    (1, 10000002, "2024-03-01 23:59:00", "TIENDA_02", "Alimentación Fresca", "Pan", 1.25, 4),
    (2, 10000003, "2024-03-02 09:40:00", "TIENDA_01", "Bebidas", "Vino", 25.00, 1),
    (2, 10000004, "2024-03-02 00:00:00", "TIENDA_03", "Limpieza", "Lejía", 2.01, 1),
    (2, 10000004, "2024-03-02 00:00:00", "TIENDA_03", "Limpieza", "Detergente", 1.00, 2),
    (2, 10000002, "2024-03-02 12:00:00", "TIENDA_02", "Despensa", "Sal", 1.00, 2),
]

# Dirty lines: non-positive and missing amounts, a null ticket with free text
# as its time, and a time inside a daylight-saving gap.
DIRTY = [
    (1, "2024-03-01 10:00:00", "TIENDA_01", "Bebidas", "Vino", 0.00, 1),
    (2, "2024-03-01 10:00:00", "TIENDA_01", "Bebidas", "Vino", 2.00, -1),
    (3, "2024-03-01 10:00:00", "TIENDA_01", "Bebidas", "Vino", None, 1),
    (4, "2024-03-01 10:00:00", "TIENDA_01", "Bebidas", "Vino", None, 0),
    (None, "not a date", "TIENDA_01", "Bebidas", "Vino", 3.00, 1),
    (6, "2024-03-31 02:30:00", "TIENDA_02", "Despensa", "Sal", 1.00, None),
]


@pytest.fixture
def tiny(spark):
    rows = [r[1:] + (f"bronze/ventas_super_2024030{r[0]}_120000.parquet",) for r in TINY]
    return spark.createDataFrame(
        rows,
        "ticket_id long, timestamp string, tienda_id string, categoria string, producto string, "
        "precio_unitario double, cantidad long, archivo string",
    )


@pytest.fixture
def tiny_batches(spark):
    def batch(n):
        return spark.createDataFrame([r[1:] for r in TINY if r[0] == n], SALES)

    return batch(1), batch(2)


@pytest.fixture
def dirty(spark):
    return spark.createDataFrame(
        [r + ("bronze/ventas_super_20240302_120000.parquet",) for r in DIRTY],
        "ticket_id long, timestamp string, tienda_id string, categoria string, producto string, "
        "precio_unitario double, cantidad long, archivo string",
    )
