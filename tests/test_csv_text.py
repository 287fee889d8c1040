"""Golden cases for splitting saved listing CSV text into records."""

import pyarrow as pa

from pagetables.functions.csvtext import split_records, to_int
from pagetables.sources import csv


def test_doubled_quotes_and_null_company():
    text = ',link,job_title,company_name,location,listing_date\n0,u1,"Analyst, ""BI""",,"Helsinki, Finland",2023-08-31\n'
    assert split_records(text) == [["0", "u1", 'Analyst, "BI"', None, "Helsinki, Finland", "2023-08-31"]]


def test_crlf_bom_na_and_quoted_empty():
    text = "\ufeff,link,job_title\r\n0,u1,NA\r\n1,\"\",x\r\n"
    assert split_records(text) == [["0", "u1", "NA"], ["1", None, "x"]]


def test_quoted_line_break_and_cut_last_line():
    text = ',link,job_title\n0,u1,"two\nlines"\n1,u2,cut'
    assert split_records(text) == [["0", "u1", "two\nlines"]]
    assert split_records(',link\n0,"open quote\n') == []


def test_header_only_and_empty():
    assert split_records(",link,job_title\n") == []
    assert split_records("") == []
    assert split_records(None) == []


def test_lone_carriage_return_is_data():
    assert split_records(",a\n0,x\ry\n") == [["0", "x\ry"]]


def test_to_int():
    assert to_int("12") == 12
    assert to_int("x") is None
    assert to_int(None) is None


def test_cut_file_gives_no_false_record():
    """Wherever a file is cut off, only whole records come out."""
    text = 'i,l,t\n0,a,"x ""y""\nz"\r\n1,"b,""",\n2,c,"""d"""\n'
    whole = split_records(text)
    assert whole == [["0", "a", 'x "y"\nz'], ["1", 'b,"', None], ["2", "c", '"d"']]
    for end in range(len(text)):
        found = split_records(text[:end])
        assert found == whole[: len(found)]


def test_malformed_integers_are_null():
    assert [to_int(v) for v in ("--5", "-", "", "9999999999", "-7", "²")] == [None, None, None, None, -7, None]


def test_a_large_file_is_parsed_in_parts():
    text = ",link\n" + "".join(f"{i},u{i}\n" for i in range(25_000))
    batch = pa.RecordBatch.from_pydict({"file_path": ["f"], "csv_text": [text]})
    parts = list(csv._record_parts(batch, ["link"], "pos", {"link": "string"}))
    assert max(len(p["rec"]) for p in parts) <= 10_000
    assert [r for p in parts for r in zip(p["rec"], p["link"])] == [(i, f"u{i}") for i in range(25_000)]
