"""Check that long texts are processed without truncation, using synthetic descriptions."""

import pytest

from lotline.catalog import QUERIES
from lotline.tables import RAW_COLUMNS
from tests.comparing import assert_rows
from tests.odd_tables import write_tables

PADDING = 'un "mot", 7\n' * 100_000 + "9" * 200_000
TEXTS = {1: f"{PADDING} et 41 m²", 2: f"{PADDING} et 42 m²", 3: f"{PADDING} et 42 m²"}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    quoted_text = '"' + TEXTS[1].replace('"', '""') + '"'
    csv_records = [
        ",".join(RAW_COLUMNS),
        "1" + "," * 22 + quoted_text,
        f"2,{quoted_text}",
    ]
    tables = {
        "listings": [
            {"listing_id": n, "city": "Brest", "description_fr": text}
            for n, text in TEXTS.items()
        ],
        "listing_csv": [(n, "long.csv", n, text) for n, text in enumerate(csv_records)],
    }
    data_dir = str(tmp_path_factory.mktemp("long"))
    write_tables(data_dir, tables)
    return lambda query_name: QUERIES[query_name](spark, data_dir)


def test_csv_parsing_preserves_long_texts(run):
    assert_rows(
        run("silver_listings_job").select("listing_id", "description_fr"), TEXTS.items()
    )
    assert_rows(
        run("read_csv_declared_schema").select("listing_id", "description_fr"),
        [(1, TEXTS[1]), (2, None)],
    )
    assert_rows(
        run("csv_reject_quarantine").select("record_no", "field_count"), [(2, 2)]
    )


def test_area_extraction_and_clustering_use_full_text(run):
    assert_rows(
        run("area_from_description").selectExpr("listing_id", "int(stated_area)"),
        [(1, 41), (2, 42), (3, 42)],
    )
    assert_rows(run("relisting_clusters"), [(1, 1, 1), (2, 2, 2), (3, 2, 2)])
