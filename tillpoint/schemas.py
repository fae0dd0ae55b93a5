"""Fixed schemas of the tables the jobs read and write.

Column names are the chain's own (Spanish) so that existing files load
unchanged. Every field is nullable, as in the files.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw receipt line as the tills upload it.
SALES = StructType(
    [
        StructField("ticket_id", LongType()),
        StructField("timestamp", StringType()),
        StructField("tienda_id", StringType()),
        StructField("categoria", StringType()),
        StructField("producto", StringType()),
        StructField("precio_unitario", DoubleType()),
        StructField("cantidad", LongType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES.fields]

# Raw receipt line plus the key of the batch file it arrived in.
SALES_WITH_FILE = StructType(SALES.fields + [StructField("archivo", StringType())])
SALES_WITH_FILE_COLUMNS = [f.name for f in SALES_WITH_FILE.fields]

# Store-by-category report.
GOLD = StructType(
    [
        StructField("tienda_id", StringType()),
        StructField("categoria", StringType()),
        StructField("ingresos_totales", DoubleType()),
        StructField("total_tickets", LongType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

# Stored product review.
REVIEWS = StructType(
    [
        StructField("fecha_review", StringType()),
        StructField("producto", StringType()),
        StructField("categoria", StringType()),
        StructField("review_cliente", StringType()),
        StructField("fuente", StringType()),
    ]
)
REVIEWS_COLUMNS = [f.name for f in REVIEWS.fields]

# Raw batches that are no longer read from their own file: the batch's key and
# the folder that holds its lines now (null when it was withdrawn).
SET_ASIDE = StructType(
    [
        StructField("clave", StringType()),
        StructField("paquete", StringType()),
    ]
)

# Product catalogue: one category per product.
CATALOG = StructType(
    [
        StructField("producto", StringType()),
        StructField("categoria", StringType()),
    ]
)

# Fixed layout of a lake under one root URI.
BRONZE_DIR = "bronze"
SET_ASIDE_DIR = "bronze_set_aside"
PACKED_DIR = "bronze_packed"
WITHDRAWN_DIR = "bronze_withdrawn"
GOLD_DIR = "gold/store_report"
CLEAN_GOLD_DIR = "gold/store_report_clean"
REVIEWS_DIR = "reviews/product_reviews"
CHECKED_LINES_DIR = "silver/ventas"

# Time format of stored sale and review times (wall clock, no zone).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def schema_mismatch(actual: StructType, expected: StructType) -> list[str]:
    """Differences between two schemas, matching columns by name.

    Returns human-readable problems: missing columns, extra columns and
    columns of another type. Column order and nullability are ignored.
    """
    want = {f.name: f.dataType for f in expected.fields}
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for name in want:
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != want[name]:
            problems.append(
                f"column {name} is {have[name].simpleString()}, "
                f"expected {want[name].simpleString()}"
            )
    for name in have:
        if name not in want:
            problems.append(f"extra column {name}")
    return problems
