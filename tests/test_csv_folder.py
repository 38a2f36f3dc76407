"""Folders of CSV files whose headers differ. All lines are made up for the test."""

from __future__ import annotations

import datetime
import os

from panelcast.sources.csv_folder import load_folder

CLAIMS = '''footnote,initial_claims,area_code,week_text
"revised, see ""notes""
on page 2",120.5, aa-1 ,2001-7-4
,NaN,AA-2,2001-07-11
"",,aa-2,2001-02-30
plain,7,AA-3,
'''


def test_columns_go_by_name_and_quoted_breaks_stay_in_a_field(spark, tmp_path):
    files = {
        "claim_weeks.csv": CLAIMS,
        "rate one+.csv": '"value","date_text","area_code"\n4.5,2001-01-01,bb-1\n4.5,2001-01-01,bb-1\nfew,2001-4-1,bb-1\n',
        "other.csv": "area_code,when\nbb-2,2001-01-01\n",
        "parts.csv/part-0001.csv": "area_code,date_text,value\nbb-3,2002-01-01,1\n",
        "parts.csv/part-0002.csv": "date_text,area_code,value\n2002-04-01,bb-3,2\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(tmp_path / os.path.dirname(name), exist_ok=True)
        (tmp_path / name).write_text(text)
    readings, quarantine = load_folder(spark, str(tmp_path))
    day = datetime.date
    assert sorted(map(tuple, readings.collect()), key=str) == sorted(
        [
            ("claim_weeks.csv", "AA-1", day(2001, 7, 4), 120.5),
            ("claim_weeks.csv", "AA-2", day(2001, 7, 11), None),
            ("rate one+.csv", "BB-1", day(2001, 1, 1), 4.5),
            ("rate one+.csv", "BB-1", day(2001, 1, 1), 4.5),
            ("rate one+.csv", "BB-1", day(2001, 4, 1), None),
            ("parts.csv", "BB-3", day(2002, 1, 1), 1.0),
            ("parts.csv", "BB-3", day(2002, 4, 1), 2.0),
        ],
        key=str,
    )
    assert sorted((r["file_name"], r["reason"]) for r in quarantine.collect()) == [
        ("claim_weeks.csv", "bad_date"),
        ("claim_weeks.csv", "empty_date"),
        ("other.csv", "no_date_column"),
    ]


def test_records_stay_in_the_tasks_that_read_them(spark, tmp_path):
    (tmp_path / "rate.csv").write_text("area_code,date_text,value\nbb-1,2001-01-01,4.5\n")
    readings, quarantine = load_folder(spark, str(tmp_path))
    assert (readings.count(), quarantine.count()) == (1, 0)
    for table in (readings, quarantine):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
