"""Tables stored by cohort hold the same rows, and a cohort reads only its own part."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from citeweave.operators import cohort_store
from citeweave.operators.cohort import field_cohort, restrict
from citeweave.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_cohort_loads_whole(spark, data_root, out_dir, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    tables = {name: t(name) for name in cohort_store.PAPER_KEYS}
    root = out_dir + "/store"
    cohort_store.store(tables, root)
    for name, rows in tables.items():
        stored = cohort_store.stored(spark, root, SCHEMAS, name).drop(cohort_store.BUCKET)
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()

    sizes = (t.paa().where("institutionid is not null").groupBy("institutionid")
             .agg(F.countDistinct("paperid").alias("n")).orderBy("n", "institutionid").collect())
    field = t.paperfields().groupBy("fieldid").count().orderBy(F.desc("count"), "fieldid").first()[0]
    for institution in (sizes[0][0], sizes[-1][0], -1):
        ids = field_cohort(t.paa(), t.paperfields(), institution, field)
        for name, rows in cohort_store.load_cohort(spark, root, SCHEMAS, institution, field).items():
            want = restrict(tables[name], ids, cohort_store.PAPER_KEYS[name])
            assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
    # A small institution's cohort reads few of the folders; an unknown one has none.
    near = cohort_store.institution_buckets(spark, root, sizes[0][0])
    papers = cohort_store.stored(spark, root, SCHEMAS, "papers")
    assert 0 < len(near) <= sizes[0]["n"] < papers.select(cohort_store.BUCKET).distinct().count()
    loaded = cohort_store.load_cohort(spark, root, SCHEMAS, sizes[0][0], field)["papers"]
    assert re.search(rf"PartitionFilters: \[[^\]]*{cohort_store.BUCKET}", loaded._jdf.queryExecution().toString())
    assert cohort_store.institution_buckets(spark, root, -1) == []
