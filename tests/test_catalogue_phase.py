"""The catalogue phase on made-up pulls: quarantine, counts and idle batches."""

from datetime import datetime

from cdcweave.plans import jobs
from cdcweave.sources.landed import LANDED_SCHEMAS

AT = datetime(2026, 9, 1)


def test_rejects_are_kept_and_counted_and_an_idle_batch_writes_nothing(spark):
    body = ('{"a": {"providerCatalogueId": "1", "name": "one"}, "b": {"providerCatalogueId": "x"}, "c": 5, '
            '"d": {"providerCatalogueId": "2", "isDeleted": "Yes"}, "e": {"providerCatalogueId": "3", "name": "first", "name": "last"}}')
    pulls = spark.createDataFrame([(7, 1, "providercatalogue", 4, None, AT, body), (8, 1, "other", 4, None, AT, body)], LANDED_SCHEMAS["catalogue_pulls"])
    tenants = spark.createDataFrame([(9, 1, 5, 6, AT, '{"6": {"tenantId": "6", "name": "six"}, "7": {"tenantId": "7"}}')], LANDED_SCHEMAS["tenant_pulls"])
    registry = spark.createDataFrame([(1, 1, 0, AT, '{"entries": [], "globalCatalog": {"schemaRevision": 4}}')], LANDED_SCHEMAS["registry_pages"])
    lake = jobs.new_lake(spark, "catalogue-test")
    assert jobs.catalogue_batch(lake, 1, pulls, tenants, registry)
    kept = lake.read_appended("catalogue_rejects", jobs.CATALOGUE_REJECTS_SCHEMA).collect()
    assert {tuple(r[:5]) + (tuple(r.missing),) for r in kept} == {
        ("providercatalogue", 7, 1, 1, None, ("provider_id", "name")), ("providercatalogue", 7, 2, 1, None, ("provider_id", "name")),
        ("tenant", 9, 1, 1, 7, ("name",))}
    assert lake.commits()[-1]["metrics"] == {"poison_providercatalogue": 2, "poison_tenant": 1}
    dims = {tuple(r) for r in jobs.read_catalogue_dims(lake).collect()}
    assert dims == {("provider", None, 1, "one", None, False), ("provider", None, 3, "first", None, False), ("tenant", 5, 6, "six", None, False)}

    assert not jobs.catalogue_batch(lake, 2, pulls.limit(0), tenants, registry)
    assert lake.last_batch() == 1

    # A quiet cycle with the same bad tenant writes nothing; a new one is put in quarantine.
    known = spark.createDataFrame([(10, 2, 5, 6, AT, '{"7": {"tenantId": "7"}}')], LANDED_SCHEMAS["tenant_pulls"])
    assert not jobs.catalogue_batch(lake, 2, pulls.limit(0), known, registry)
    new = spark.createDataFrame([(11, 3, 5, 6, AT, '{"8": {"tenantId": "8"}}')], LANDED_SCHEMAS["tenant_pulls"])
    assert jobs.catalogue_batch(lake, 2, pulls.limit(0), new, registry)
    assert lake.commits()[-1]["written"] == ["catalogue_rejects"] and lake.commits()[-1]["metrics"] == {"poison_tenant": 1}
