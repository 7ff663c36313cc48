"""Records published from landed files, against plain Python over the same rows."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listingflow.plans import file_topic_queries as Q
from listingflow.schema import LISTING_FIELDS, TABLE_COLUMNS
from listingflow.sources import decode_messages, read_table
from listingflow.streaming.publish import published_lines
from helpers import rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip("no such tables")
    return path


def current_rows(spark, folder):
    """Per row key the greatest record by file order, then topic order; nulls are smallest."""
    best = {}
    for r in decode_messages(read_table(spark, folder, "listing_file_messages")).where("reason is null").collect():
        found = {h.key: bytes(h.value).decode() for h in r.headers or []}
        moment = found.get("file_mtime") and datetime.datetime.fromisoformat(found["file_mtime"])
        line = found.get("line_no") and int(found["line_no"])
        order = [(v is not None, v) for v in (moment, found.get("file_path"), line, r.timestamp, r.topic, r.partition, r.offset)]
        if r.rowkey not in best or order > best[r.rowkey][0]:
            best[r.rowkey] = order, r
    return best


def test_latest_file_line_wins_and_old_prices_are_found(spark, folder):
    best = current_rows(spark, folder)
    assert rows(Q.ingest_file_topic_to_table(spark, folder)) == rows([[r[c] for c in TABLE_COLUMNS] for _, r in best.values()])
    cars = defaultdict(list)
    for order, r in best.values():
        cars[tuple(r[c] for c in Q.CAR_FIELDS)].append((order, r.rowkey, r.price))
    want = [(k, p, *max(car)[1:]) for car in cars.values() for _, k, p in car if k != max(car)[1]]
    assert rows(Q.superseded_listings(spark, folder)) == rows(want) and want


def test_lines_and_records_are_reconciled(spark, folder):
    published = {(r.file_path, r.line_no) for r in published_lines(read_table(spark, folder, "listing_lines")).collect()}
    records = defaultdict(set)
    firsts = {}
    for r in read_table(spark, folder, "listing_file_messages").collect():
        found = {h.key: bytes(h.value).decode() for h in r.headers or []}
        if "file_path" in found:
            path = found["file_path"]
            records[path, int(found["line_no"])].add((r.topic, r.partition, r.offset))
            firsts[path] = min(firsts.get(path, r.timestamp), r.timestamp)
    landed = read_table(spark, folder, "listing_lines").collect()
    want = set()
    for line in {(r.file_path, r.line_no) for r in landed}:
        n = len(records[line])
        problem = ("missing" if n == 0 else "repeated" if n > 1 else None) if line in published else "unexpected" if n else None
        if problem:
            want.add((*line, n, problem))
    assert rows(Q.reconcile_files_with_topic(spark, folder)) == rows(want)
    times = {}
    for r in landed:
        times[r.file_path] = max(times.get(r.file_path, r.file_mtime), r.file_mtime)
    lags = [(p, t, firsts.get(p), firsts.get(p) and (firsts[p] - t).total_seconds()) for p, t in times.items()]
    assert rows(Q.ingest_lag_per_file(spark, folder)) == rows(lags)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_price_predictions_are_close(spark, data_root, size):
    from listingflow.operators.pricing import evaluation_rows, predict_prices
    cars = read_table(spark, os.path.join(data_root, size), "car_listings").select("rowkey", *LISTING_FIELDS)
    found = predict_prices(cars).join(cars.select("rowkey", "price"), "rowkey").where(evaluation_rows())
    assert found.select(F.median(F.abs(F.col("predicted_price") / F.col("price") - 1))).first()[0] <= 0.15
