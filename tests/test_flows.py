"""Source folders with and without the optional centroid table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripworks.functions import geo
from tripworks.plans import flows


def test_missing_centroid_table_falls_back_to_imputed_points(spark, tiny_dir, scratch):
    folder = f"{scratch}/no_centroids"
    for name in ("yellow_trips", "zone_boxes"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    bronze = flows.bronze(spark, folder)
    raw = flows.yellow_trips(spark, folder)
    expected = raw.select(
        geo.hashed_longitude(F.col("PULocationID")).alias("lon"), geo.hashed_latitude(F.col("DOLocationID")).alias("lat")
    )
    got = bronze.select(F.col("pickup_longitude").alias("lon"), F.col("dropoff_latitude").alias("lat"))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert bronze.filter(F.col("pickup_longitude").isNull()).count() == 0


def test_centroid_table_is_used_when_present(spark, tiny_dir):
    bronze = flows.bronze(spark, tiny_dir)
    unmatched = bronze.filter(F.col("pickup_longitude").isNull()).count()
    ids = flows.yellow_trips(spark, tiny_dir).filter(F.col("PULocationID") >= 264).count()
    assert unmatched == ids


def test_absent_source_column_is_skipped_then_named(spark, tiny_dir, scratch):
    import pytest

    from tripworks.operators import conform
    from tripworks.sources.tables import MissingColumnsError, read_source

    folder = f"{scratch}/partial"
    spark.read.parquet(f"{tiny_dir}/yellow_trips.parquet").drop("payment_type", "tip_amount").write.parquet(
        f"{folder}/yellow_trips.parquet")
    raw = read_source(spark, folder, "yellow_trips")
    assert "payment_type" not in raw.columns and "tip_amount" not in raw.columns
    adapted = conform.adapt_columns(raw)
    assert "payment_type_code" not in adapted.columns and adapted.count() == raw.count()
    with pytest.raises(MissingColumnsError) as err:
        conform.to_bronze(raw, None)
    assert err.value.missing == ["payment_type_code"]
