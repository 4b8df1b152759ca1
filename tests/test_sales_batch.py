import csv
from pathlib import Path

import pytest

from tests.support import landed
from tillbook.jobs.sales_batch import run_sales_batch
from tillbook.operators.geography import PostalDirectory
from tillbook.sources.schemas import MissingColumnError

# Both exports contain synthetic test data.
ORDERS_CSV = """\
pk_sales_order,postal_code,country_code,currency,currency_rate,created_at
o1,9437.0,HU,HUF,0.0025,2025-01-10 09:00:00
o1,1111.0,HU,HUF,1,2025-01-10 09:00:00
o2,"ring ""B""
twice",SK,EUR,1,2025-02-10 09:00:00
"""
LINES_CSV = """\
row_no,pk_sales_order_item,fk_sales_order,fk_item,\
product_price_local_currency,product_cost_eur,sold_qty
1,l1,o1,whey,4000,6,2
2,l2,o1,shaker,0,1,1
3,l3,o2,whey,11,6,1
4,l4,o2,,11,6,1
"""


@pytest.fixture
def run(spark, tmp_path):
    columns = "country_code postal_code place_name state_name latitude longitude"
    gazetteer = landed(
        spark, "gazetteer", columns, ("HU", "9437", "Hegy", "", 47.6, 16.8)
    )
    directory = PostalDirectory(gazetteer, landed(spark, "geocoder_replies", ""))
    (tmp_path / "sales_order_item.csv").write_text(LINES_CSV)
    return lambda: run_sales_batch(
        spark, str(tmp_path), str(tmp_path / "out"), directory
    )


def read_csv_records(csv_dir):
    contents = [file.read_text() for file in sorted(Path(csv_dir).glob("*.csv"))]
    return [
        record
        for text in contents
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_missing_column_fails_batch_before_writing(run, tmp_path):
    (tmp_path / "sales_order.csv").write_text(
        ORDERS_CSV.replace("currency_rate", "rate")
    )
    with pytest.raises(
        MissingColumnError, match="sales_order.csv lacks .*currency_rate"
    ):
        run()
    assert not (tmp_path / "out").exists()
