"""Ids as short keys: equal where the text is, and back to the same text."""

from __future__ import annotations

from marketlens.functions.ids import compact_id, id_text, text_ids

# "a" and "61" hold the same byte once as text and once as digits; "abc" has an odd number of digits.
IDS = ["299946478d8962818f40364b856f759c", "299946478D8962818F40364B856F759C", "a", "61", "6100", "abc", "0abc", "",
       "00", "01", "pedido-ç", "299946478d8962818f40364b856f759", " 61", "61\n", None]


def test_keys_differ_as_texts_do_and_give_them_back(spark):
    rows = (spark.createDataFrame([(x,) for x in IDS], "order_id string").withColumn("key", compact_id("order_id"))
            .withColumn("back", id_text("key")).collect())
    assert [r.back for r in rows] == IDS
    assert len({r.key and bytes(r.key) for r in rows}) == len(IDS)
    assert rows[-1].key is None and len(rows[0].key) == 17


def test_only_text_columns_named_as_ids_are_ids(spark):
    df = spark.createDataFrame([], "order_id string, order_item_id int, order_status string, product_id string")
    assert text_ids(df) == ["order_id", "product_id"]
