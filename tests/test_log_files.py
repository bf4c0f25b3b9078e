"""Gzip log files read like the table of their lines."""

import gzip

from edgewatch.plans import logs
from edgewatch.sources.access_log import read_log_files


def test_files_give_numbered_lines_and_requests(spark, tmp_path):
    files = {  # made-up log lines: a header, a byte that isn't UTF-8, a carriage return, an empty line
        "cdn-logs/SITE1.2026-03-02-10.a1.gz": [b"#Fields: date time c-ip sc-status", b"2026-03-02\t10:00:01\t10.0.0.1\t200", b"", b"2026-03-02\t10:00:02\t10.0.0.\xff\t404"],
        "cdn-logs/old/SITE2.2026-03-02-11.b 2.gz": [b"2026-03-02\t11:00:00\r"] + [b"short"] * 12_000,
        "cdn-logs/SITE3.2026-03-02-11.c3.gz": [],
    }
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(b"".join(line + b"\n" for line in lines)))
    (tmp_path / "notes.txt").write_text("not a log file")
    expected = sorted((name, number, line) for name, lines in files.items() for number, line in enumerate(lines, 1))
    assert sorted((r.object_key, r.line_no, bytes(r.line)) for r in read_log_files(spark, str(tmp_path)).collect()) == expected
    requests = {(r.site_id, r.line_no): (r.c_ip, r.sc_status) for r in logs.requests_in_files(spark, f"file:{tmp_path}").collect()}
    assert requests[("SITE1", 2)] == ("10.0.0.1", "200") and requests[("SITE1", 4)] == ("10.0.0.�", "404")
