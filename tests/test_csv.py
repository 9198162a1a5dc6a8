"""CSV line parsing against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from eventlens.sources import assign_missing_channels, csv_events, csv_rejects, parse_csv_lines
from eventlens.schema import CSV_DROPS_SCHEMA
from tests.conftest import assert_same_rows, data_dirs

TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def read_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None


def split_fields(body):
    fields, current, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field):
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field


def brute_force_parse(lines):
    """Accepted rows and rejects by a straightforward loop over each file's lines."""
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    accepted, rejected = [], []
    for name, numbered in files.items():
        numbered.sort()
        header = None
        for no, line in numbered:
            body = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = [unquote(f) for f in split_fields(body.removeprefix("\ufeff"))]
                continue
            if body == "":
                continue
            fields = [unquote(f) for f in split_fields(body)]
            value = {col: (fields[i] or None) for i, col in enumerate(header)} if len(fields) == len(header) else None
            if value is None:
                rejected.append((name, no, "field_count", line))
                continue
            user = value.get("user_id")
            if user is not None and not (INTEGER.fullmatch(user) and -(2**63) <= int(user) < 2**63):
                rejected.append((name, no, "bad_user_id", line))
                continue
            stamp = value.get("timestamp")
            if stamp is not None and read_time(stamp) is None:
                rejected.append((name, no, "bad_timestamp", line))
                continue
            kind = value.get("event_type")
            accepted.append((name, no, int(user) if user is not None else None,
                             kind.lower() if kind is not None else None,
                             read_time(stamp) if stamp is not None else None, value.get("channel")))
    return accepted, rejected


# Made-up export lines for the test: a byte-order mark, carriage returns,
# quoted commas and quotes, a newline inside quotes, empty and NA fields,
# bad counts, bad ids, bad times, a repeated header and an unclosed quote.
ODD_LINES = [
    ("a.csv", 1, "\ufeffuser_id,event_type,timestamp,channel\r"),
    ("a.csv", 2, '1,"upload_file,retry",2024-01-01 10:00:00,organic\r'),
    ("a.csv", 3, '2,"say ""hi""",2024-01-01,\r'),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, '"",NA,"",paid_ads\r'),
    ("a.csv", 6, "3,login,2024-02-30 10:00:00,organic\r"),
    ("a.csv", 7, "user_id,event_type,timestamp,channel\r"),
    ("a.csv", 8, "12.5,login,2024-01-01,organic\r"),
    ("a.csv", 9, "4,login\r"),
    ("a.csv", 10, '5,"upload_file\n",2024-03-05T14:02:11.327,organic\r'),
    ("a.csv", 11, "99999999999999999999,login,2024-01-01,organic\r"),
    ("a.csv", 12, '6,"open,2024-01-01,organic\r'),
    ("b.csv", 1, "user_id,event_type,timestamp"),
    ("b.csv", 2, "+7,SIGNUP,2024-01-01 00:00:00"),
    ("b.csv", 3, "-8,Login ,"),
    ("b.csv", 4, "9,login,2024-01-01 10:00:00,extra"),
    ("b.csv", 5, ""),
    ("b.csv", 6, "10,login, 2024-01-01"),
]


def check(spark, lines):
    df = spark.createDataFrame(lines, CSV_DROPS_SCHEMA)
    parsed = parse_csv_lines(df)
    accepted, rejected = brute_force_parse(lines)
    assert_same_rows([tuple(r) for r in csv_events(parsed).collect()], accepted)
    assert_same_rows([tuple(r) for r in csv_rejects(parsed).collect()], rejected)


def test_odd_lines(spark):
    check(spark, ODD_LINES)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_given_exports(spark, data_dir):
    table = pq.read_table(f"{data_dir}/csv_drops.parquet").to_pylist()
    check(spark, [(r["file_name"], r["line_no"], r["line"]) for r in table])


def test_channel_labels_are_uniform_and_repeatable(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/csv_drops.parquet")
    parsed = parse_csv_lines(df)
    first = assign_missing_channels(parsed)
    second = assign_missing_channels(parse_csv_lines(spark.read.parquet(f"{data_root}/sf0.01/csv_drops.parquet")))
    assert first.exceptAll(second).count() == 0
    drawn = first.join(parsed.where("not has_channel").select("file_name", "line_no"), ["file_name", "line_no"])
    shares = {r["channel"]: r["count"] for r in drawn.groupBy("channel").count().collect()}
    total = sum(shares.values())
    assert total >= 3000 and set(shares) == {"organic", "paid_ads", "referral"}
    assert all(0.30 <= n / total <= 0.37 for n in shares.values())
    carried = parsed.where("has_channel and reason is null").select("file_name", "line_no", "channel")
    assert first.join(carried.select("file_name", "line_no"), ["file_name", "line_no"]).exceptAll(carried).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_quarantine_summary_counts_rejects_per_batch(spark, data_dir):
    from collections import Counter

    from eventlens.operators import audits
    from eventlens.sources import read_event_log, with_quarantine_reason

    lines = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/csv_drops.parquet").to_pylist()]
    accepted, rejected = brute_force_parse(lines)
    raw = pq.read_table(f"{data_dir}/event_log.parquet").to_pylist()
    line_totals = Counter(r[0] for r in accepted) + Counter(r[0] for r in rejected)
    line_bad = Counter((r[0], r[2]) for r in rejected)
    event_totals = Counter(None if r["loaded_at"] is None else str(r["loaded_at"]) for r in raw)
    event_bad = Counter(
        None if r["loaded_at"] is None else str(r["loaded_at"])
        for r in raw
        if r["timestamp"] is not None and read_time(r["timestamp"]) is None
    )
    want = [("csv", f, reason, n, line_totals[f], n / line_totals[f]) for (f, reason), n in line_bad.items()]
    want += [("event_log", b, "unreadable_timestamp", n, event_totals[b], n / event_totals[b])
             for b, n in event_bad.items()]
    summary = audits.quarantine_summary(
        with_quarantine_reason(read_event_log(spark, f"{data_dir}/event_log.parquet")),
        parse_csv_lines(spark.createDataFrame(lines, CSV_DROPS_SCHEMA)),
    )
    assert_same_rows([tuple(r) for r in summary.collect()], want)


def test_csv_files_keep_records_and_their_numbers(spark, tmp_path):
    from eventlens.sources import read_csv_files

    # Files made up for the test.
    (tmp_path / "a.csv").write_bytes(b'user_id,event_type,timestamp\r\n1,"log\nin",2024-01-01\r\n\r\n2,login,\r\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.csv").write_bytes(b"user_id,event_type,timestamp\n3,logout,2024-01-02")
    (tmp_path / "empty.csv").write_bytes(b"")
    rows = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in read_csv_files(spark, str(tmp_path)).collect()}
    assert rows == {
        ("a.csv", 1): "user_id,event_type,timestamp\r",
        ("a.csv", 2): '1,"log\nin",2024-01-01\r',
        ("a.csv", 3): "\r",
        ("a.csv", 4): "2,login,\r",
        ("b.csv", 1): "user_id,event_type,timestamp",
        ("b.csv", 2): "3,logout,2024-01-02",
    }


def open_after(text, at, inside):
    """Whether a quoted field is left open at the end of a line, read from ``at``."""
    while True:
        if not inside:
            if text[at : at + 1] == '"':
                inside, at = True, at + 1
                continue
            comma = text.find(",", at)
            if comma < 0:
                return False
            at = comma + 1
            continue
        quote = text.find('"', at)
        if quote < 0:
            return True
        if text[quote + 1 : quote + 2] == '"':
            at = quote + 2
        elif text[quote + 1 :] in ("", "\r"):
            return False
        elif text[quote + 1] == ",":
            inside, at = False, quote + 2
        else:
            at = quote + 1


def closing_place(text):
    """Where a line ends a field left open before it; False if it begins fields of its own, None if nothing tells."""
    if re.match(r'(?:[^"]*,)?""(?=,|\r?\Z)', text):
        return False
    rest = re.match(r'[^"]*(?:""[^"]*)*', text).end()
    if rest == len(text):
        return None
    return rest + 1 if re.match(r",|\r?\Z", text[rest + 1 :]) else False


def records_of(lines):
    records, first = [], 0
    while first < len(lines):
        last, is_open = first, open_after(lines[first], 0, False)
        while is_open:
            follower = next((n for n in range(last + 1, len(lines)) if closing_place(lines[n]) is not None), None)
            if follower is None or closing_place(lines[follower]) is False:
                break
            last, after = follower, closing_place(lines[follower])
            is_open = lines[last][after : after + 1] == "," and open_after(lines[last], after + 1, False)
        records.append("\n".join(lines[first : last + 1]))
        first = last + 1
    return records


@pytest.mark.parametrize("block", ["128m", "60b"])
def test_records_are_found_whatever_block_they_lie_in(spark, tmp_path, block):
    import random

    from eventlens.sources import read_csv_files

    # Lines made up for the test, most of them with damaged quotes.
    draw, want = random.Random(7), {}
    pieces = ['"', '""', ",", "a", '5" x', "\r", '"b"', ',"', '",', ',"c,d"', ',""', '","', 'x"y']
    for number in range(40):
        lines = ["".join(draw.choice(pieces if draw.random() < 0.5 else ["a", ","]) for _ in range(draw.randrange(6))) for _ in range(40)]
        lines[-1] += "z"
        (tmp_path / f"{number}.csv").write_bytes("\n".join(lines).encode())
        want |= {(f"{number}.csv", n): record for n, record in enumerate(records_of(lines), 1)}
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in read_csv_files(spark, str(tmp_path)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == want


def test_a_stray_quote_costs_one_record(spark, tmp_path):
    from eventlens.sources import read_csv_files

    # An export made up for the test, with an inch sign, a quote that nothing closes and one very long value.
    lines = ["user_id,event_type,timestamp"] + [f'{n},"login, again",2024-01-01' if n % 3 else f"{n},login,2024-01-01" for n in range(100)]
    lines[20:20] = ['7,5" screen,2024-01-02', '8,"open,2024-01-03', '9,"' + 'a,""b' * 100_000 + '",2024-01-04']
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    stored = spark.createDataFrame([("a.csv", n, line) for n, line in enumerate(lines, 1)], CSV_DROPS_SCHEMA)
    read = parse_csv_lines(read_csv_files(spark, str(tmp_path)))
    for kept in (csv_events, csv_rejects):
        want = [tuple(r)[1:] for r in kept(parse_csv_lines(stored)).collect()]
        assert_same_rows([tuple(r)[1:] for r in kept(read).collect()], want)
    assert csv_events(read).count() == 101 and csv_rejects(read).count() == 2


def test_no_line_reads_all_lines_after_it(spark, tmp_path):
    """A frame that ends with the partition is computed anew for every row, so a long file would take quadratic time."""
    from eventlens.sources import read_csv_files

    (tmp_path / "a.csv").write_text('user_id,event_type,timestamp\n1,"log\nin",2024-01-01\n')
    plan = read_csv_files(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
