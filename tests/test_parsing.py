"""Access-log parsing: made-up lines with the requests or quarantine reasons they must give."""

import datetime as dt

import pytest

from edgewatch.sources.access_log import access_log_requests, log_parse_quarantine

FILE = "cdn-logs/SITE1.2026-03-02-04.ab12.gz"
NAMED = b"#Fields: date time c-ip cs-method cs-uri-stem sc-status"
TIMED = b"#Fields: date time c-ip sc-status time-taken"
AT = dt.datetime(2026, 3, 2, 4, 5, 6)
STANDARD = b"2026-03-02\t04:05:06\tFRA1\t10\t192.0.2.1\tGET\thost\t/a\t200"

#: Lines of one file; the last one's client, path, status and latency, or why it is set aside.
CASES = {
    "standard order without a header": ([STANDARD], ("192.0.2.1", "/a", "200", None)),
    "order named by the header": ([b"#Version: 1.0", NAMED, b"2026-03-02\t04:05:06\t192.0.2.2\tGET\t/b c\t404"], ("192.0.2.2", "/b c", "404", None)),
    "surplus fields are ignored": ([NAMED, b"2026-03-02\t04:05:06\t192.0.2.2\tGET\t/b\t404\tmore"], ("192.0.2.2", "/b", "404", None)),
    "the latest header counts": ([NAMED, TIMED, b"2026-03-02\t04:05:06\t192.0.2.3\t503\t0.25"], ("192.0.2.3", None, "503", "0.25")),
    "a name given twice takes the last value": ([b"#Fields: date time c-ip c-ip", b"2026-03-02\t04:05:06\tfirst\tlast"], ("last", None, None, None)),
    "fewer fields than named: standard order": ([NAMED, b"2026-03-02\t04:05:06\tFRA1\t10\t192.0.2.4"], ("192.0.2.4", None, None, None)),
    "unpadded dates and times": ([b"2026-3-2\t4:5:6"], (None, None, None, None)),
    "values stay as they are": ([b"2026-03-02\t04:05:06\tFRA1\t10\t-\tGET\thost\t/%C3%A9\t+404\r"], ("-", "/%C3%A9", "+404\r", None)),
    "bytes that are no text are replaced": ([b"2026-03-02\t04:05:06\tFRA1\t10\t::1\tGET\thost\t/\xff\t200"], ("::1", "/\ufffd", "200", None)),
    "a single field": ([b"2026-03-02"], "too_few_fields"),
    "an impossible date": ([b"2026-02-30\t04:05:06"], "bad_time"),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(FILE.replace("ab12", f"f{i}"), n, bytearray(line)) for i, (given, _) in enumerate(CASES.values())
            for n, line in enumerate([b"", b"# a remark", *given], 1)]
    return spark.createDataFrame(rows, "object_key string, line_no long, line binary")


def test_every_line_gives_its_request_or_reason(lines):
    good = {r.object_key: r for r in access_log_requests(lines).collect()}
    bad = {r.object_key: r.reason for r in log_parse_quarantine(lines).collect()}
    assert len(good) + len(bad) == len(CASES)
    for i, (case, (given, expected)) in enumerate(CASES.items()):
        key = FILE.replace("ab12", f"f{i}")
        if isinstance(expected, str):
            assert bad[key] == expected, case
        else:
            r = good[key]
            assert (r.c_ip, r.cs_uri_stem, r.sc_status, r.time_taken) == expected, case
            assert (r.site_id, r.ts.replace(tzinfo=None), r.line_no) == ("SITE1", AT, len(given) + 2), case
