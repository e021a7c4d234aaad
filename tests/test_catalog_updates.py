"""A catalog rewritten in place shows in the next job of the same session."""

from __future__ import annotations

from hypemeter import jobs
from tests import golden


def test_rewritten_aliases_are_read_afresh(spark):
    tables = golden.sample_tables()
    folder = golden.write_tables(spark, tables)
    before = {r.term for r in jobs.entity_dictionary(spark, folder).collect()}
    rows, schema = tables["alias_lines"]
    added = spark.createDataFrame([*rows, (99, "brandnewname")], schema)
    added.write.mode("overwrite").parquet(f"{folder}/alias_lines.parquet")
    after = {r.term for r in jobs.entity_dictionary(spark, folder).collect()}
    assert after - before == {"brandnewname"}
