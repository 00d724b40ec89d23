"""Answers from dump text files, and product histories over a series of dumps."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from catalens import session
from catalens.operators import quality
from catalens.plans import archives, products, reviews, similarity
from catalens.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views


def _record(number, asin, rank, *more):
    return [f"Id: {number}", f"ASIN: {asin}", f"  title: Item {asin}", "  group: Book", f"  salesrank: {rank}", *more, ""]


# made-up dumps: the later file lists X again with other reviews, and Y only as discontinued
EARLIER = _record(1, "X", 50, "  similar: 1  Y", "  2001-1-1  cutomer: C1  rating: 5  votes: 9  helpful: 9") + _record(2, "Y", 7)
LATER = _record(1, "X", 40, "  similar: 2  Y  Z", "  reviews: total: 2  downloaded: 2  avg rating: 4",
                "  2002-1-1  cutomer: C1  rating: 5  votes: 3  helpful: 1", "  2002-2-1  cutomer: C2  rating: 5  votes: 3  helpful: 2") + [
    "Id: 2", "ASIN: Y", "  discontinued product", ""] + _record(3, "Z", 9)
EXPECTED = {
    ("top_helpful_high", "X", 1, "2", 2.0), ("top_helpful_high", "X", 2, "1", 1.0), ("better_selling_similar", "X", 1, "Z", 9.0),
    ("mean_rating_by_year", "X", 1, "2002", 5.0), ("best_sellers_in_group", "Book", 1, "Z", 9.0),
    ("best_sellers_in_group", "Book", 2, "X", 40.0), ("top_rated_in_group", "Book", 1, "X", 4.0),
}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("copied", [False, True])
def test_answers_use_each_products_latest_record(spark, tmp_path, end, copied):
    for place, name, lines in [("", "dump-2001.txt", EARLIER), ("", "dump-2002.txt", LATER)] + [("again", "dump-2001.txt", EARLIER)] * copied:
        (tmp_path / "in" / place).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / place / name).write_bytes("".join(line + end for line in lines).encode())
    found = archives.answers_from_dumps(spark, f"{tmp_path}/in/{{*.txt,*/*.txt}}" if copied else f"{tmp_path}/in", f"{tmp_path}/out")
    assert {tuple(r) for r in found.collect()} == EXPECTED
    assert spark.read.parquet(f"{tmp_path}/out/products.parquet").count() == 3


def test_answers_equal_those_of_each_question(spark):
    root = data_dir("odd")
    listed = tables.reviews(spark, root).withColumnRenamed("loaded_at", "_").selectExpr("*", "review_id as review_seq")
    found = archives.answer_all(tables.products(spark, root), listed, tables.similar_edges(spark, root)).collect()
    of = lambda question: [(r.subject, r.item, r.value) for r in found if r.question == question]
    for band in ("high", "low"):
        single = getattr(reviews, f"top_helpful_{band}_all")(spark, root).collect()
        assert_same_rows(of(f"top_helpful_{band}"), [(r.asin, str(r.review_id), r.helpful) for r in single], band)
    assert_same_rows(of("better_selling_similar"), [(r.asin, r.similar_asin, r.salesrank) for r in similarity.better_selling_similar_all(spark, root).collect()])
    assert_same_rows(of("mean_rating_by_year"), [(r.asin, str(r.review_year), r.mean_rating) for r in reviews.mean_rating_by_year_all(spark, root).collect()])
    assert_same_rows(of("best_sellers_in_group"), [(r.product_group, r.asin, r.salesrank) for r in products.best_sellers_per_group(spark, root).collect()])
    assert len({(r.question, r.subject, r.position) for r in found}) == len(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_matches_sql(spark, folder):
    result = archives.product_history(spark, data_dir(folder))
    cursor = duck_views(data_dir(folder)).execute(archives.PRODUCT_HISTORY_SQL)
    assert result.columns == [d[0] for d in cursor.description]
    assert_same_rows(result.collect(), cursor.fetchall(), folder)


def test_working_folders_are_removed_after_use(spark, tmp_path):
    kept = session.work_dir(spark, "kept")
    with session.intermediates_removed(spark):
        made = session.materialize(spark.range(5), "made")
        made.write.parquet(kept)
    assert spark.read.parquet(kept).count() == 5
    assert not os.path.exists(made.inputFiles()[0].removeprefix("file://"))


def test_validation_passes_clean_rows_on(spark, tmp_path):
    root = data_dir("odd")
    problems = reviews.review_validation(spark, root, f"{tmp_path}/checked")
    clean, bad = quality.split_reviews(tables.reviews(spark, root), tables.products(spark, root))
    passed = quality.clean_reviews(spark, f"{tmp_path}/checked")
    assert passed.columns == clean.columns and passed.count() > 0
    assert_same_rows(passed.collect(), clean.collect(), "clean")
    assert_same_rows(problems.collect(), bad.collect(), "problems")
