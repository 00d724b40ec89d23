"""Dump parsing: SQL forms, block-size invariance and reading text files."""

from __future__ import annotations

import os
import tempfile

import pytest

from catalens.plans import dump as plans
from catalens.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = {
    "dump_products": (plans.dump_products, plans.DUMP_PRODUCTS_SQL),
    "dump_review_summary": (plans.dump_review_summary, plans.DUMP_REVIEW_SUMMARY_SQL),
    "dump_reviews": (plans.dump_reviews, plans.DUMP_REVIEWS_SQL),
    "dump_similar_edges": (plans.dump_similar_edges, plans.DUMP_SIMILAR_EDGES_SQL),
    "dump_malformed_lines": (plans.dump_malformed_lines, plans.DUMP_MALFORMED_LINES_SQL),
    "dump_tagged_lines": (plans.dump_tagged_lines, plans.DUMP_TAGGED_LINES_SQL),
    "dump_product_changes": (plans.dump_product_changes, plans.DUMP_PRODUCT_CHANGES_SQL),
    "dump_records": (plans.dump_records, plans.DUMP_RECORDS_SQL),
    "merge_dump_into_products": (plans.merge_dump_into_products, plans.MERGE_DUMP_INTO_PRODUCTS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    result = job(spark, root)
    cursor = duck_views(root).execute(sql)
    assert result.columns == [d[0] for d in cursor.description]
    assert_same_rows(result.collect(), cursor.fetchall(), f"{name}@{folder}")


# A made-up dump for the test: a preamble, a bare record, labels inside a title, a repeated
# review line, a review line cut short and an unindented reviews header.
EXAMPLE = [
    "# made-up catalogue for the test: these two lines are not a record",
    "Total items: 4",
    "",
    "Id:   0",
    "ASIN: 0000000000",
    "  discontinued product",
    "",
    "Id:   1",
    "ASIN: 0000000011",
    "  title: On rating: ASIN: group: Id: labels",
    "  group: Video Games",
    "  salesrank: 500",
    "  similar: 3  B000000022  0000000033  0999999999",
    "  categories: 1",
    "   |Books[1]|Drama[2]",
    "  reviews: total: 7  downloaded: 3  avg rating: 4.5",
    "    2002-5-17  cutomer: A1  rating: 5  votes:   4  helpful:   2",
    "    2004-13-40  cutomer:  A2  rating: 4  votes:   9  helpful:   7",
    "    2004-13-40  cutomer:  A2  rating: 4  votes:   9  helpful:   7",
    "    2003-1-9   cutomer: A4  rating: 1  votes:   7  help",
    "",
    "Id:   2",
    "ASIN: B000000022",
    "  title: Last",
    "  group: Book",
    "  salesrank: -1",
    "  similar: 0",
    "  categories: 0",
    "reviews: total: 1  downloaded: 1  avg rating: 5",
    "    2001-1-1  cutomer: A7  rating: 5  votes:   1  helpful:   1",
]


def _write(folder, name, lines, newline):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(newline.join(lines))
