"""Tables that jobs write: folders by month, and merges into them."""

import pytest
from marketlens.sources.raw import read_raw_table, read_raw_tables


def _files(path):
    return {str(p.relative_to(path)) for p in path.glob("purchase_month=*/*.parquet")}


def test_a_damaged_table_is_not_a_missing_one(spark, tmp_path):
    (tmp_path / "order_payments.parquet").mkdir()
    (tmp_path / "order_payments.parquet" / "part.parquet").write_text("not a table")
    tables = read_raw_tables(spark, str(tmp_path), ["order_reviews", "order_payments"])
    assert tables.get("order_reviews") is None
    with pytest.raises(Exception, match="part.parquet"):
        tables.require("order_payments").count()


def test_csv_exports_with_line_breaks(spark, tmp_path):
    # made up for the test
    (tmp_path / "order_reviews.csv").write_text('review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\nr1,o1,5,,"two\nlines, ""quoted""",2022-01-01 00:00:00,2022-01-02 00:00:00\n')
    (tmp_path / "sellers.csv").write_text('seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,"sao paulo, centro",SP\n')
    assert read_raw_table(spark, str(tmp_path), "order_reviews", "csv").first().review_comment_message == 'two\nlines, "quoted"'
    assert read_raw_table(spark, str(tmp_path), "sellers", "csv").first().seller_city == "sao paulo, centro"
