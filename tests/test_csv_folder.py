"""Landed CSV files read as a text stream, with exact line numbers."""

import os

from pyspark.sql import functions as F

from listingflow.streaming.publish import start_publish_csv_folder
from listingflow.streaming.sources import run_to_end


def test_csv_folder_publish_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "2026-01-02"), exist_ok=True)
    # made-up CSV drops for the test: a header, Windows line ends, a bad price, a quoted comma
    a = ("model,year,price,transmission,mileage,fuelType,tax,mpg,engineSize\r\n"
         "A Class,2018,18500,Manual,21000,Petrol,145,53.3,1.3\r\n"
         "C Class,2016,n/a,Manual,40000,Diesel,20,64.2,2.1\r\n"
         '"SL, Roadster",2014,27000.5,Semi-Auto,33000,Petrol,300,31.0,3.5\r\n')
    b = "".join(f"E Class,2020,{1000 + i},Automatic,{i},Petrol,20,50.0,2.0\n" for i in range(2000))
    with open(os.path.join(folder, "2026-01-02", "drop-1.csv"), "w") as f:
        f.write(a)
    with open(os.path.join(folder, "2026-01-02", "drop-2.csv"), "w") as f:
        f.write(b)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        q, out = start_publish_csv_folder(spark, folder, os.path.join(scratch, "pub"), trigger="1 second")
        run_to_end(q)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    msgs = spark.read.parquet(out.messages)
    rej = spark.read.parquet(out.rejects)
    drop2 = msgs.where(F.col("file_path").endswith("drop-2.csv"))
    assert drop2.count() == 2000
    assert drop2.where(F.col("value").contains(f'"price":{1000 + 1499}.0')).first().line_no == 1500
    assert drop2.select(F.max("line_no")).first()[0] == 2000
    got = {(r.line_no, r.reason) for r in rej.collect()}
    assert got == {(1, "bad_number"), (3, "bad_number")}
    first = msgs.where(F.col("file_path").endswith("drop-1.csv")).orderBy("line_no").collect()
    assert [r.line_no for r in first] == [2, 4]
    assert first[1].value.startswith('{"model":"SL, Roadster"')
