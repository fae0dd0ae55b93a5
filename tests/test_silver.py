"""The clean line table kept by a stream."""

import random

import pytest
from pyspark.sql import functions as F
from tillpoint.schemas import SALES_COLUMNS
from tillpoint.sources import lake


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def catalog(spark):
    products = [("Leche", "Alimentación Fresca"), ("Vino", "Bebidas"), ("Té", "Bebidas"), ("TÉ", "Bebidas"), ("Sal", "Despensa")]
    return spark.createDataFrame(products, "producto string, categoria string")


@pytest.fixture
def uploads(spark, tiny, dirty):
    """Made-up batches: three uploads of the same lines, a near copy, dirty lines and labels, a repeated line."""
    labels = tiny.select(
        "ticket_id", "timestamp", F.concat(F.lit(" "), F.lower("tienda_id")).alias("tienda_id"), F.upper("categoria").alias("categoria"),
        F.when(F.col("producto") == "Pan", "té").otherwise(F.concat(F.lower("producto"), F.lit("\t"))).alias("producto"), "precio_unitario", "cantidad",
    )
    first = labels.unionByName(labels.limit(1))
    parts = [first, first.orderBy("precio_unitario"), first, labels.unionByName(labels.where("producto like 'vino%'").limit(1)), dirty.select(*SALES_COLUMNS)]
    keyed = [p.withColumn("archivo", F.lit(f"bronze/n{i}/ventas_super_2024030{i + 1}_120000.parquet")) for i, p in enumerate(parts)]
    lines = keyed[0]
    for k in keyed[1:]:
        lines = lines.unionByName(k)
    return lines


def test_settings_of_the_session_reach_object_storage():
    # Made-up credentials.
    values = {
        "fs.s3a.endpoint": "http://minio:9000/", "fs.s3a.access.key": "made-up", "fs.s3a.secret.key": "made-up too",
        "fs.s3a.session.token": "t", "fs.s3a.path.style.access": "true", "fs.s3a.endpoint.region": "eu-south-2",
    }
    found = lake.s3_arguments(values.get)
    assert found == {"endpoint_override": "minio:9000", "scheme": "http", "access_key": "made-up", "secret_key": "made-up too", "session_token": "t", "region": "eu-south-2"}
    assert lake.s3_arguments({}.get) == {}
    assert lake.s3_arguments({"fs.s3a.endpoint": "host", "fs.s3a.connection.ssl.enabled": "false"}.get) == {"endpoint_override": "host", "scheme": "http", "force_virtual_addressing": True}
    assert lake.s3_arguments({"fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"}.get) == {"anonymous": True}
