"""Product reviews written by a chat language model.

``review_prompts`` builds one request text per product, ``complete_text``
sends each row's text to a model client inside Spark tasks (one client per
partition, one call per row, a failing row recorded rather than fatal), and
``review_records`` turns logged replies into stored review rows.

The model client is injected: ``client_factory`` is a picklable callable,
run on the executors, that returns an object with a
``complete(prompt: str) -> str`` method. Any hosted or local chat endpoint
can be wrapped this way; no credentials live in this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillpoint.functions.labels import strip_ws
from tillpoint.functions.times import format_wall_clock

# Request sent for each product: a shopper's short favourable review
# (15 words at most) of product %1$s in category %2$s.
DEFAULT_TEMPLATE = (
    "Eres cliente habitual de un supermercado. Escribe una reseña breve y favorable, "
    "de 15 palabras como máximo, del producto «%1$s» de la categoría «%2$s», "
    "explicando por qué te gusta."
)

REVIEW_SOURCE = "AI_Generated"


class ChatClient(Protocol):
    """What ``complete_text`` needs from a model client."""

    def complete(self, prompt: str) -> str: ...


def review_prompts(products: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Products plus ``prompt``; null product or category text is inserted as ''."""
    return products.withColumn(
        "prompt",
        F.format_string(
            template, F.coalesce("producto", F.lit("")), F.coalesce("categoria", F.lit(""))
        ),
    )


def complete_text(
    df: DataFrame,
    client_factory: Callable[[], ChatClient],
    prompt_col: str = "prompt",
    max_partitions: int | None = None,
) -> DataFrame:
    """Rows plus ``solicitado`` (call time), ``respuesta`` and ``error``.

    One call per row; an exception is caught and stored in ``error`` with a
    null reply. Rows are dealt out to as many tasks as the session runs at a
    time, or to ``max_partitions``, which caps the number of concurrent callers.
    Calls are side effects in a lazy plan: materialise the result once
    (write it) rather than running several actions on it.
    """
    out_schema = StructType(
        df.schema.fields
        + [
            StructField("solicitado", StringType()),
            StructField("respuesta", StringType()),
            StructField("error", StringType()),
        ]
    )

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for pdf in batches:
            stamps, replies, errors = [], [], []
            for prompt in pdf[prompt_col]:
                stamps.append(datetime.now().strftime("%Y-%m-%d %H:%M:%S"))
                try:
                    if client is None:
                        client = client_factory()
                    reply = client.complete(prompt)
                    replies.append(None if reply is None else str(reply))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(solicitado=stamps, respuesta=replies, error=errors)

    callers = max_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(callers).mapInPandas(call_partition, out_schema)


def review_records(responses: DataFrame, as_of: str | None = None) -> DataFrame:
    """Stored review rows from model replies.

    Drops failed calls (an error, or no reply), strips leading and trailing
    Unicode white space from the reply (inner newlines are kept; a reply of
    only white space becomes ''), and stamps the review time and source.
    """
    ok = responses.where(F.col("error").isNull() & F.col("respuesta").isNotNull())
    return ok.select(
        format_wall_clock(as_of).alias("fecha_review"),
        "producto",
        "categoria",
        strip_ws("respuesta").alias("review_cliente"),
        F.lit(REVIEW_SOURCE).alias("fuente"),
    )


REVIEW_RECORDS_SQL = r"""
SELECT '2026-12-01 00:00:00' AS fecha_review, producto, categoria,
       regexp_replace(respuesta,
           '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$',
           '', 'g') AS review_cliente,
       'AI_Generated' AS fuente
FROM respuestas_ia WHERE error IS NULL AND respuesta IS NOT NULL
"""

REVIEW_PROMPTS_SQL = """
WITH top AS (
  SELECT producto, categoria, CAST(count(*) AS BIGINT) AS total FROM ventas
  GROUP BY producto, categoria
  ORDER BY total DESC, producto ASC NULLS LAST, categoria ASC NULLS LAST LIMIT 5
)
SELECT producto, categoria, total,
       'Eres cliente habitual de un supermercado. Escribe una reseña breve y favorable, '
       || 'de 15 palabras como máximo, del producto «' || coalesce(producto, '')
       || '» de la categoría «' || coalesce(categoria, '') || '», explicando por qué te gusta.'
           AS prompt
FROM top
"""


def reviews_with_sales(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Stored reviews next to their product's line count in the raw layer.

    For the dashboard's review panel: each review row (repeats kept) with
    ``lineas``, the number of raw lines whose (producto, categoria) pair
    equals the review's exactly, 0 when the product has none. Lines are
    counted per pair first, so only one row per pair meets the reviews.
    """
    counts = sales.groupBy("producto", "categoria").agg(F.count(F.lit(1)).alias("lineas"))
    joined = reviews.join(counts, ["producto", "categoria"], "left")
    return joined.select(
        "fecha_review",
        "producto",
        "categoria",
        "review_cliente",
        F.coalesce("lineas", F.lit(0)).alias("lineas"),
    )


REVIEWS_WITH_SALES_SQL = f"""
WITH r AS ({REVIEW_RECORDS_SQL}),
c AS (SELECT producto, categoria, count(*) AS n FROM ventas GROUP BY ALL)
SELECT r.fecha_review, r.producto, r.categoria, r.review_cliente,
       CAST(coalesce(c.n, 0) AS BIGINT) AS lineas
FROM r LEFT JOIN c ON c.producto = r.producto AND c.categoria = r.categoria
"""
