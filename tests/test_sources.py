"""Sources read from files, an embedded database and injected fetchers written by the tests."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest
from tillroll.sources.csv_table import read_csv_table
from tillroll.sources.documents import read_document_tables
from tillroll.sources.json_table import read_json_table
from tillroll.sources.object_store import object_path, parse_object_url, read_object
from tillroll.sources.store_api import (
    fetch_store_responses, from_recordings, land_store_responses, latest_store_rows, over_http,
    parse_store_responses, store_count_from)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


CSV = ('"",name,price,note\n'
       '0,"tea, green",£1.00,"said ""hi"""\n'
       '1,"two\nlines",N/A,\n'
       '2,plain,NULL,null\n'
       '3, padded ,nan,NaN\n')


def test_csv_header_label_quotes_breaks_and_tokens(spark, scratch_dir):
    write(f"{scratch_dir}/p.csv", CSV)
    df = read_csv_table(spark, f"{scratch_dir}/p.csv")
    assert df.columns == ["unnamed_0", "name", "price", "note"]
    assert [tuple(r) for r in df.orderBy("unnamed_0").collect()] == [
        ("0", "tea, green", "£1.00", 'said "hi"'),
        ("1", "two\nlines", None, None),
        ("2", "plain", None, None),
        ("3", " padded ", None, None),
    ]


def test_json_both_layouts_give_the_same_rows(spark, scratch_dir):
    columns = {"a": {"0": "x", "1": None, "2": 3}, "b": {"0": "y", "2": "z"}}
    records = [{"a": "x", "b": "y"}, {"a": None}, {"a": 3, "b": "z"}]
    write(f"{scratch_dir}/c/doc.json", json.dumps(columns))
    write(f"{scratch_dir}/r/doc.json", json.dumps(records))
    expected = [("3", "z"), ("x", "y"), (None, None)]
    for layout in ("c", "r"):
        df = read_json_table(spark, f"{scratch_dir}/{layout}")
        assert df.columns == ["a", "b"]
        assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)


def test_json_of_neither_layout_is_an_error(spark, scratch_dir):
    write(f"{scratch_dir}/bad/doc.json", json.dumps({"a": 1}))
    with pytest.raises(ValueError):
        read_json_table(spark, f"{scratch_dir}/bad")


def test_object_urls():
    assert parse_object_url("s3://my.bucket/a/b.csv") == ("my.bucket", "a/b.csv")
    assert parse_object_url("https://my.bucket.s3.eu-west-1.amazonaws.com/a/b.json") == \
        ("my.bucket", "a/b.json")
    assert object_path("s3://b/k.csv") == "s3a://b/k.csv"
    assert object_path("s3://b/k.csv", {"b": "/data/b"}) == "/data/b/k.csv"
    with pytest.raises(ValueError):
        parse_object_url("ftp://b/k.csv")


def test_object_extension_picks_the_reader(spark, scratch_dir):
    write(f"{scratch_dir}/bucket/x/t.CSV", "a,b\n1,2\n")
    write(f"{scratch_dir}/bucket/x/t.Json", json.dumps([{"a": "1"}]))
    roots = {"data.bucket": f"{scratch_dir}/bucket"}
    csv = read_object(spark, "s3://data.bucket/x/t.CSV", roots)
    assert [tuple(r) for r in csv.collect()] == [("1", "2")]
    js = read_object(spark, "https://data.bucket.s3.eu-west-2.amazonaws.com/x/t.Json", roots)
    assert [tuple(r) for r in js.collect()] == [("1",)]
    with pytest.raises(ValueError):
        read_object(spark, "s3://data.bucket/x/missing.xlsx", roots)


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def pipe_extractor():
    def extract(content):
        for page, block in enumerate(content.decode().split("\f"), start=1):
            lines = block.strip().split("\n")
            names = lines[0].split("|")
            yield page, [dict(zip(names, line.split("|"))) for line in lines[1:]]
    return extract


def test_document_tables_stack_by_column_name(spark, scratch_dir):
    write(f"{scratch_dir}/docs/a.txt", "card|expiry\n1|01/30\f" "card|expiry\n2|02/30")
    write(f"{scratch_dir}/docs/b.txt", "expiry|card|provider\n03/30|3|VISA")
    df = read_document_tables(spark, f"{scratch_dir}/docs/*.txt", pipe_extractor())
    assert df.columns == ["card", "expiry", "provider"]
    assert sorted(map(tuple, df.collect())) == [("1", "01/30", None), ("2", "02/30", None),
                                                ("3", "03/30", "VISA")]


def body(index, code, staff="9"):
    return json.dumps({"index": index, "address": "1 Road", "longitude": "1.5", "lat": None,
                       "locality": "Town", "store_code": code, "staff_numbers": staff,
                       "opening_date": "2001-01-01", "store_type": "Local", "latitude": "50.1",
                       "country_code": "GB", "continent": "Europe"})


def responses(spark):
    # Made-up API responses: failures, a retry, a re-fetch with a newer staff count.
    t = pd.Timestamp("2023-05-14 09:00:00")
    rows = [
        (1, 200, body(1, "ST-1"), t),
        (1, 200, body(1, "ST-1", "10"), t + pd.Timedelta(minutes=5)),
        (2, 503, None, t), (2, 200, body(2, "ST-2"), t + pd.Timedelta(minutes=1)),
        (3, 200, body(3, "ST-3")[:40], t),
        (4, 500, None, t),
        (5, 404, '{"error": "no store"}', t),
        (6, 200, json.dumps({"index": 6, "address": "x"}), t),
    ]
    return spark.createDataFrame(pd.DataFrame(rows, columns=[
        "store_number", "status_code", "body", "fetched_at"]))


def test_parse_store_responses(spark):
    stores, failed = parse_store_responses(responses(spark))
    assert sorted((r.store_number, r.staff_numbers) for r in stores.collect()) == [
        (1, "10"), (1, "9"), (2, "9"), (6, None)]
    assert sorted((r.store_number, r.status_code) for r in failed.collect()) == [
        (2, 503), (3, 200), (4, 500), (5, 404)]


def test_latest_good_response_per_store(spark):
    rows, unanswered = latest_store_rows(responses(spark))
    assert sorted((r["index"], r.staff_numbers) for r in rows.collect()) == [(1, "10"), (2, "9")]
    assert sorted((r.store_number, r.last_status) for r in unanswered.collect()) == [
        (3, 200), (4, 500), (5, 404), (6, 200)]


def test_fetch_spreads_requests_over_tasks(spark):
    def fake_fetch(url, headers, timeout):
        number = int(url.rsplit("/", 1)[1])
        return (200, body(number, f"ST-{number}")) if number % 3 else (500, None)

    got = fetch_store_responses(spark, 9, "https://api.example/stores/", {"x-api-key": "k"},
                                partitions=3, send=over_http(fetch=fake_fetch))
    rows = sorted((r.store_number, r.status_code) for r in got.collect())
    assert rows == [(i, 500 if i % 3 == 0 else 200) for i in range(9)]
    assert store_count_from('{"number_of_stores": 12}') == 12
    assert store_count_from("{}") == 451


COUNT_URL, BASE_URL = "https://api.example/count", "https://api.example/stores"


def test_landing_fetches_once_per_run(spark, scratch_dir):
    from tillroll.sinks.warehouse import Warehouse

    def fake_fetch(url, headers, timeout):
        if url == COUNT_URL:
            return 200, '{"number_of_stores": 5}'
        number = int(url.rsplit("/", 1)[1])
        return (503, "busy") if number == 3 else (200, body(number, f"ST-{number}"))

    def failing_fetch(url, headers, timeout):
        raise AssertionError("fetched again")

    wh = Warehouse(spark, scratch_dir)
    first = land_store_responses(wh, "run-1", COUNT_URL, BASE_URL, partitions=2,
                                 send=over_http(fetch=fake_fetch))
    again = land_store_responses(wh, "run-1", COUNT_URL, BASE_URL, partitions=2,
                                 send=over_http(fetch=failing_fetch))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert len(wh.commits("store_api_responses")) == 1
    assert [tuple(r) for r in wh.read("store_api_responses__failed").collect()] == [(3, 503)]
    rows, unanswered = latest_store_rows(again)
    assert rows.count() == 4 and unanswered.count() == 1


def test_recorded_exchanges_answer_by_url_and_headers(spark, scratch_dir):
    from tillroll.sinks.warehouse import Warehouse
    # Made-up exchanges; the key is invented.
    key = '{"x-api-key":"made-up",  "accept": "json"}'
    recordings = spark.createDataFrame([
        (COUNT_URL, key, 200, '{"number_of_stores": 4}'), (COUNT_URL, "{}", 403, "no key"),
        (f"{BASE_URL}/0", key, 200, body(0, "ST-0")), (f"{BASE_URL}/1", "{}", 200, "other headers"),
        (f"{BASE_URL}/2", key, 200, '{"index": 2,'), (f"{BASE_URL}/4", key, 200, "past the count"),
    ], "url string, request_headers string, status_code int, body string")
    send = from_recordings(recordings)
    wh = Warehouse(spark, scratch_dir)
    landed = land_store_responses(wh, "r", COUNT_URL, BASE_URL,
                                  {"accept": "json", "x-api-key": "made-up"}, send=send)
    assert sorted((r.store_number, r.status_code, r.body) for r in landed.collect()) == [
        (0, 200, body(0, "ST-0")), (1, 404, ""), (2, 200, '{"index": 2,'), (3, 404, "")]
    assert all(r.fetched_at for r in landed.collect())
    with pytest.raises(RuntimeError, match="403"):
        land_store_responses(wh, "without-key", COUNT_URL, BASE_URL, send=send)


def test_users_and_orders_load_from_the_database(spark, medium_folder):
    from tillroll.plans import loads
    from tillroll.sources.landing import read_landed
    url = "jdbc:derby:memory:loadtest;create=true"
    for name in ("legacy_users", "orders_table"):
        read_landed(spark, medium_folder, name).write.jdbc(
            url, f'"{name}"', mode="overwrite", properties=DERBY)
    for table, landed in ((loads.TABLES_BY_NAME["dim_users"], loads.load_users),
                          (loads.TABLES_BY_NAME["orders_table"], loads.load_orders)):
        # Derby stores the text as CLOB, which it cannot compare with a literal, so the
        # cleaning filters run in Spark instead of the database.
        got = loads.load_from_database(spark, table, url, "APP", DERBY, num_partitions=3,
                                       push_down=False)
        expected = landed(spark, medium_folder)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        loads.load_from_database(spark, loads.TABLES_BY_NAME["dim_products"], url, "APP", DERBY)


def test_cards_load_from_documents(spark, scratch_dir):
    from tillroll.plans.loads import load_cards_from_documents
    # Made-up card rows, including a repeated page header and a marked number.
    write(f"{scratch_dir}/cards/a.txt",
          "card_number|expiry_date|card_provider|date_payment_confirmed\n"
          "??4000111|01/30|VISA|2020-01-02\f"
          "card_number|expiry_date|card_provider|date_payment_confirmed\n"
          "card_number|expiry_date|card_provider|date_payment_confirmed\n"
          "5000222|02/31|Mastercard|2021/03/04")
    got = load_cards_from_documents(spark, f"{scratch_dir}/cards/*.txt", pipe_extractor())
    assert sorted(r.card_number for r in got.collect()) == ["4000111", "5000222"]


def made_up_pdf(*pages):
    """A PDF file of pages, each a list of tables given as (left, top, rows of cell texts)."""
    out = [b"%PDF-1.4\n"]
    for tables in pages:
        draw = ["BT /F1 8 Tf 40 810 Td (A title outside all tables) Tj ET"]
        for left, top, rows in tables:
            for i, row in enumerate(rows):
                for j, text in enumerate(row):
                    x, y = left + 100 * j, top - 14 * i
                    draw.append(f"{x} {y} 100 14 re S")
                    if text:
                        text = re.sub(r"([()\\\\])", r"\\\1", text)
                        draw.append(f"BT /F1 8 Tf {x + 3} {y + 4} Td ({text}) Tj ET")
        content = "\n".join(draw).encode("latin-1")
        out.append(b"<< /Length %d >>\nstream\n%s\nendstream\n" % (len(content), content))
    return b"".join(out)


def test_ruled_cells_of_pdf_pages_become_tables():
    from tillroll.sources.documents import ruled_tables
    pdf = made_up_pdf(
        [(40, 700, [("a", "b"), ("1", "x (y) \\ 10 10 5 5 re S"), ("", "endstream")]),
         (40, 630, [("b", "a"), ("2", "é")])],
        [(40, 700, [("a", "c"), ("a", "c")]), (300, 700, [("a",), ("side",)])], [])
    assert list(ruled_tables(pdf)) == [
        (1, [{"a": "1", "b": "x (y) \\ 10 10 5 5 re S"}, {"a": None, "b": "endstream"}]),
        (1, [{"b": "2", "a": "é"}]),
        (2, [{"a": "a", "c": "c"}]), (2, [{"a": "side"}])]
    assert list(ruled_tables(b"<html>503</html>")) == [] and list(ruled_tables(b"")) == []


def test_cards_from_statements_replace_their_table_and_list_other_files(spark, scratch_dir):
    from tillroll.plans import jobs
    from tillroll.sinks.warehouse import Warehouse
    # Made-up card numbers; the second table has its columns in another order.
    names = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
    pdf = made_up_pdf([(40, 700, [names, ("??4000111", "01/30", "VISA", "2020-01-02"), names]),
                       (40, 600, [names[::-1], ("2021/03/04", "Maestro", "02/31", "5000222")])])
    spark.createDataFrame([(1, "a.pdf", bytearray(pdf)), (2, "b.pdf", bytearray(b"<html>")),
                           (3, "c.pdf", bytearray(pdf))],
                          "document_id long, file_name string, content binary").write.parquet(
        f"{scratch_dir}/card_documents.parquet")
    rows = jobs.replace_cards_from_documents(spark, scratch_dir, f"{scratch_dir}/wh")
    assert sorted((r.card_number, r.expiry_date, str(r.date_payment_confirmed))
                  for r in rows.collect()) == [("4000111", "01/30", "2020-01-02"),
                                               ("5000222", "02/31", "2021-03-04")]
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert wh.read("dim_card_details").count() == 2
    assert [tuple(r) for r in wh.read("dim_card_details__skipped_documents").collect()] == [(2, "b.pdf")]
