"""Writing the catalog products: dictionary files and weight lists.

* ``dictionary``: ``term TAB entity_id TAB weight`` lines (the scorer's input);
* ``dictionary_tuples`` and ``alias_tuples``: ``(term,entity_id,weight)`` lines;
* ``keyword_weights``: one file of ``term, weight`` lines;
* ``name_weights`` and ``name_list_weights``: one file each of ``term,1`` lines;
* ``labels``: distinct (entity_id, name) pairs as Parquet;
* ``rejects/dictionary``: rejected keyword and label lines with the reason.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hypemeter.sinks import text as render
from hypemeter.sinks import writers
from hypemeter.sources import catalog
from hypemeter.sources.tables import Tables


def export_catalog(spark: SparkSession, folder: str, out_root: str) -> None:
    """Write every catalog product of the input folder under ``out_root``."""
    t = Tables(spark, folder)
    out = out_root.rstrip("/")
    dictionary = catalog.entity_dictionary(t.alias_lines, t.keyword_lines)
    writers.write_text(render.dictionary_tsv_lines(dictionary), f"{out}/dictionary")
    writers.write_text(render.dictionary_tuple_lines(dictionary), f"{out}/dictionary_tuples")
    writers.write_text(
        render.dictionary_tuple_lines(catalog.alias_table(t.alias_lines)), f"{out}/alias_tuples"
    )
    writers.write_single_text_file(
        catalog.term_weight_lines(catalog.keyword_weights(t.keyword_lines), ", "),
        f"{out}/keyword_weights",
    )
    writers.write_single_text_file(
        catalog.term_weight_lines(catalog.name_unit_weights(t.alias_lines), ","),
        f"{out}/name_weights",
    )
    writers.write_single_text_file(
        catalog.term_weight_lines(catalog.name_list_unit_weights(t.alias_lines), ","),
        f"{out}/name_list_weights",
    )
    catalog.entity_labels(t.label_lines).write.mode("overwrite").parquet(f"{out}/labels")
    catalog.dictionary_line_rejects(t.keyword_lines, t.label_lines).write.mode("overwrite").parquet(
        f"{out}/rejects/dictionary"
    )
