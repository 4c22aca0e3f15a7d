"""CSV exports load into typed raw tables without losing or altering rows."""

from __future__ import annotations

import os
import tempfile

from helpers import ts

from marketlens.sources.csv import load_history_files, multiline_records, read_history_csv
from marketlens.sources.tables import Warehouse


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_reviews_keep_quotes_commas_line_breaks_and_emoji(spark, scratch):
    # Made-up review text for the test.
    path = write(scratch, "order_reviews",
                 'review_id,order_id,review_score,review_comment_title,review_comment_message,'
                 'review_creation_date,review_answer_timestamp\n'
                 '"r1","o1",5,,"great, ""fast""\nsecond line 👍","2021-01-01 10:00:00",'
                 '"2021-01-02 10:00:00"\n'
                 '"r2","o2",1,"",,"not a time","2021-01-02 10:00:00"\n')
    rows = read_history_csv(spark, path, "order_reviews").orderBy("review_id").collect()
    assert rows[0].review_comment_message == 'great, "fast"\nsecond line 👍'
    assert rows[0].review_comment_title is None
    assert rows[0].review_creation_date == ts("2021-01-01 10:00:00")
    assert rows[1].review_comment_title == "" and rows[1].review_comment_message is None
    assert rows[1].review_creation_date is None


def test_one_file_of_reviews_is_read_by_many_tasks(spark, scratch):
    # Made-up review text for the test: line breaks, quotes and commas anywhere, also across blocks.
    texts = [["plain", 'two\nlines, "quoted"', '\n\n"', '",\n"x",', "long\n" * 900, ""][i % 6] for i in range(600)]
    quoted = [text.replace('"', '""') for text in texts]
    path = write(scratch, "order_reviews", "review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n" + "".join(
                     f'"r{i}","o",{i % 5},5" wide,"{text}",,\n' for i, text in enumerate(quoted)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert multiline_records(spark, path).count() == 601
        rows = read_history_csv(spark, path, "order_reviews")
        assert {(r.review_id, r.review_comment_title, r.review_comment_message) for r in rows.collect()} == {
            (f"r{i}", '5" wide', text) for i, text in enumerate(texts)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_products_measures_from_float_text_and_nan(spark, scratch):
    path = write(scratch, "products",
                 "product_id,product_category_name,product_name_lenght,"
                 "product_description_lenght,product_photos_qty,product_weight_g,"
                 "product_length_cm,product_height_cm,product_width_cm\n"
                 "p1,toys,40.0,nan,,40.0,1.0,2.0,x\n"
                 "p2,nan,1.0,2.0,3.0,4.0,5.0,6.0,7.0\n")
    rows = read_history_csv(spark, path, "products").orderBy("product_id").collect()
    assert tuple(rows[0]) == ("p1", "toys", 40, None, None, 40, 1, 2, None)
    assert rows[1].product_category_name is None


def test_buyer_zip_prefixes_stay_text(spark, scratch):
    path = write(scratch, "buyers",
                 "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,"
                 "customer_state\nc1,u1,01037,\" sao paulo \",SP\n")
    row = read_history_csv(spark, path, "buyers").first()
    assert row.customer_zip_code_prefix == "01037" and row.customer_city == " sao paulo "


def test_a_failed_file_keeps_its_table_and_spares_the_others(spark, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), namespace="csvload")
    write(scratch, "sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
                              "s1,01037,x,SP\ns1,01037,x,SP\n")
    write(scratch, "buyers", "customer_id,customer_unique_id,customer_zip_code_prefix,"
                             "customer_city,customer_state\nc1,u1,00001,y,RJ\n")
    first = {r.dataset: (r.rows, r.error) for r in
             load_history_files(wh, scratch, ["sellers", "buyers"]).collect()}
    assert first == {"sellers": (2, None), "buyers": (1, None)}
    os.remove(os.path.join(scratch, "buyers.csv"))
    second = {r.dataset: (r.rows, r.error) for r in
              load_history_files(wh, scratch, ["sellers", "buyers"]).collect()}
    assert second["sellers"] == (2, None)
    assert second["buyers"][0] == 0 and second["buyers"][1]
    assert wh.table("raw", "customers").count() == 1
    assert wh.table("raw", "sellers").count() == 2


def test_bootstrap_then_refresh_from_the_raw_layer(spark, scratch):
    from marketlens.plans.warehouse import refresh
    from marketlens.sources.tables import RawLayer, bootstrap_layers

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), namespace="boot")
    created = bootstrap_layers(wh)
    assert len(created) == 11 and bootstrap_layers(wh) == []
    empty = {(r.model, r.column_name, r.rule): r.failures
             for r in refresh(wh, RawLayer(wh)).collect()}
    assert len(empty) == 31 and set(empty.values()) == {0}
    write(scratch, "order_history",
          "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
          "order_delivered_carrier_date,order_delivered_customer_date,"
          "order_estimated_delivery_date\n"
          "o1,c1,delivered,2021-01-05 10:00:00,,,2021-01-07 10:00:00,\n"
          "o1,c1,delivered,2021-01-05 10:00:00,,,2021-01-07 10:00:00,\n")
    load_history_files(wh, scratch, ["order_history"])
    loaded = {(r.model, r.column_name, r.rule): r.failures
              for r in refresh(wh, RawLayer(wh)).collect()}
    assert loaded[("stg_orders", "order_id", "unique")] == 1
    assert wh.table("marts", "mart_funnel").count() == 4


def test_command_line_refresh_prints_the_rule_report(spark, small_dir, capsys):
    from marketlens.__main__ import main

    main(["refresh", small_dir])
    printed = capsys.readouterr().out
    assert "stg_orders" in printed and "not_null_where" in printed
