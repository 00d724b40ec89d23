"""Render the catalogue as dump text, parse it back, and compare; load and merge jobs."""

from __future__ import annotations

import tempfile
from catalens.plans import dump as plans
from catalens.sources import render, tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_each_file_states_its_number_of_items(spark, monkeypatch):
    root = data_dir("sf0.001")
    products = tables.products(spark, root)
    total = products.count()
    monkeypatch.setattr(render, "FILE_PRODUCTS", -(-total // 3))
    lines = render.render_dump_lines(products, tables.reviews(spark, root), tables.similar_edges(spark, root))
    stated = {r.file_name: int(r.value.split()[-1]) for r in lines.where("line_no = 2").collect()}
    listed = {r.file_name: r["count"] for r in lines.where("value like 'Id: %'").groupBy("file_name").count().collect()}
    assert stated == listed and len(stated) == 3 and sum(stated.values()) == total


def test_load_dump_tables_rerun(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="catalens-load-test-")
    first = {r.table_name: r.row_count for r in plans.load_dump_tables(spark, root, out).collect()}
    again = {r.table_name: r.row_count for r in plans.load_dump_tables(spark, root, out).collect()}
    assert first == again
    assert first["products"] == plans.dump_products(spark, root).count()
    assert first["reviews"] == plans.dump_reviews(spark, root).count()
    assert first["similar_edges"] == plans.dump_similar_edges(spark, root).count()
    assert first["quarantine"] == plans.dump_malformed_lines(spark, root).count()
    written = spark.read.parquet(f"{out}/reviews")
    assert_same_rows(written.collect(), plans.dump_reviews(spark, root).collect(), "reviews table")
