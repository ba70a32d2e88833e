"""The standard backfill is reused only while its source files stay as they are."""

from hearthmart.plans import pipeline


def test_changed_sources_are_loaded_again(spark, tmp_path, monkeypatch):
    loads = []
    monkeypatch.setattr(pipeline, "full_load", lambda spark, src, wh, p: loads.append(wh.root))
    monkeypatch.setattr(pipeline.Warehouse, "manifests", lambda self: [1])
    monkeypatch.setattr(pipeline, "Star", lambda wh: wh.root)
    services = str(tmp_path / "services.parquet")
    spark.range(3).write.parquet(services)
    first = pipeline.backfill_warehouse(spark, str(tmp_path))
    assert pipeline.backfill_warehouse(spark, str(tmp_path)) == first and loads == [first]
    spark.range(2).write.mode("append").parquet(services)
    assert pipeline.backfill_warehouse(spark, str(tmp_path)) != first and len(loads) == 2
