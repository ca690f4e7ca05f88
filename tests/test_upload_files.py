"""Uploaded CSV files with headers, encodings and date formats of their own."""

from __future__ import annotations

import datetime as dt

from tidecast.plans.upload_files import date_formats, ingest_upload_files, parse_dates

# made-up uploads
FILES = {
    "007": b'day,sales_data_current,note\n2024-01-02,1.5,"two\n""lines"", one"\n\n2024-01-01,, outer \n',
    "a b%2": 'note,sales_data_current,date\r\nCafé,2,2024-02-29\r\n"",NaN,2024-03-01T10:00:00+02:00\r\n'.encode(),
    "latin": "date,promo,sales_data_current\n2024-01-01,true,3\n".encode() + "2024-01-02,é,x\n".encode("latin-1"),
    "short": b"date,sales_data_current,note\n2024-01-01,4\n2024-01-02\n",
    "long": b"date,sales_data_current\n2024-01-01,4\n2024-01-02,5,\n",
    "bad_day": b"date,sales_data_current\n2024-01-01,4\n2024-02-30,5\n",
    "no_target": b"date,sales\n2024-01-01,4\n",
    "twice": b"date,sales_data_current,date\n2024-01-01,4,2024-01-01\n",
    "bom": "﻿date,sales_data_current\n2024-01-01,9\n".encode(),
    "header_only": b"date,sales_data_current\n",
}


def test_files_are_read_by_their_own_header(spark, tmp_path):
    for name, data in FILES.items():
        folder = tmp_path / f"upload_id={name.replace('%', '%25')}"
        folder.mkdir()
        (folder / "sales.csv").write_bytes(data)
    accepted, rejected = ingest_upload_files(spark, str(tmp_path))
    jan = [dt.date(2024, 1, day) for day in (1, 2)]
    assert sorted(map(tuple, accepted.collect()), key=lambda r: r[:2]) == [
        ("007", 1, jan[1], 1.5, None, None, 'two\n"lines", one'),
        ("007", 2, jan[0], None, None, None, " outer "),
        ("a b%2", 1, dt.date(2024, 2, 29), 2.0, None, None, "Café"),
        ("a b%2", 2, dt.date(2024, 3, 1), None, None, None, None),
        ("bom", 1, jan[0], 9.0, None, None, None),
        ("latin", 1, jan[0], 3.0, None, True, None), ("latin", 2, jan[1], None, None, None, None),
        ("short", 1, jan[0], 4.0, None, None, None), ("short", 2, jan[1], None, None, None, None)]
    assert {r.upload_id: r.reason for r in rejected.collect()} == {
        "long": "more fields than the header in record 2", "bad_day": "no valid date in record 2",
        "no_target": "no column sales_data_current", "twice": "a column name is repeated"}


def test_one_format_has_to_fit_the_whole_file(spark):
    texts = {"a": ["1/2/2024", "13/2/2024"], "b": ["1/2/2024", "3/4/2024"], "c": ["1/13/2024"],
             "d": ["13/1/2024", "1/13/2024"], "e": ["2024-1-2", None], "f": ["2024-02-29", "2024-3-1"],
             "g": ["2024-02-30"], "h": [" 2024-02-03"], "i": ["2/1/24"], "j": ["٢/1/2024"]}
    rows = spark.createDataFrame([(k, t) for k, ts in texts.items() for t in ts], "file string, day string")
    formats = ["yyyy-M-d", "d/M/yyyy", "M/d/yyyy"]
    found = {r.file: (r.formats, r.status, r.first_date, r.last_date)
             for r in date_formats(rows, ["file"], "day", formats).collect()}
    none = ([], "none", None, None)
    assert found == {
        "a": (["d/M/yyyy"], "one", dt.date(2024, 2, 1), dt.date(2024, 2, 13)),
        "b": (["d/M/yyyy", "M/d/yyyy"], "ambiguous", None, None),
        "c": (["M/d/yyyy"], "one", dt.date(2024, 1, 13), dt.date(2024, 1, 13)),
        "d": none, "e": none, "f": (["yyyy-M-d"], "one", dt.date(2024, 2, 29), dt.date(2024, 3, 1)),
        "g": none, "h": none, "i": none, "j": none}
    days = {(r.file, r.day): r.date for r in parse_dates(rows, ["file"], "day", formats).collect()}
    assert days["a", "1/2/2024"] == dt.date(2024, 2, 1) and days["b", "1/2/2024"] is None
