"""Comment versions from export files, and single parsing of export lines."""

import datetime
import random
import re

import pytest

from forumlens.plans import comments
from forumlens.sources.comments import parse_comment_lines
from tests.brute import classify_comment_line
from tests.conftest import lines_df

VALUES = ["PostId", "Score", "Text", "UserId", "CreationDate"]
SCHEMA = "file_id bigint, line_no bigint, line string, exported_at timestamp_ntz"


def plain_versions(rows):
    """Versions of each comment, worked out line by line."""
    seen = {}
    for r in rows:
        reason, attrs = classify_comment_line(r.line)
        if reason is None:
            key = (attrs["Id"], r.exported_at)
            entry = (r.file_id, r.line_no, tuple(attrs[v] for v in VALUES))
            seen[key] = max(seen.get(key, entry), entry)
    out = []
    for (comment, at), (_, _, values) in sorted(seen.items()):
        last = out[-1] if out and out[-1][0] == comment else None
        if last and last[1] == values:
            continue
        if last:
            last[3] = at
        out.append([comment, values, at, None])
    return sorted((c, *v, a, str(b)) for c, v, a, b in out)


def as_rows(df):
    return sorted((r.row_key, r.post_id, r.score, r.text, r.user_id, r.creation_date, r.valid_from, str(r.valid_to)) for r in df.collect())


@pytest.mark.parametrize("part", ["odd", "sf0.001"])
def test_versions_of_the_export_table(spark, data_root, part):
    rows = spark.read.parquet(f"{data_root}/{part}/comment_exports.parquet").collect()
    assert as_rows(comments.comment_versions(spark, f"{data_root}/{part}")) == plain_versions(rows)


def test_files_in_any_order_and_number_of_runs(spark, scratch):
    rng = random.Random(4)
    start = datetime.datetime(2024, 1, 1)
    # Made-up exports: edits, restored texts, a comment twice in one file and a broken line.
    files = [
        [(k, n, f'<row Id="{rng.randrange(8)}" Score="{rng.randrange(2)}" Text="a &amp; b" />', start + datetime.timedelta(days=30 * k)) for n in range(1, 9)]
        + [(k, 9, f'<row Id="{k}"', start + datetime.timedelta(days=30 * k))]
        for k in range(5)
    ]
    again = [(9, n, line, at) for _, n, line, at in files[2]]
    want = plain_versions([r for f in files for r in spark.createDataFrame(f, SCHEMA).collect()])
    for k, runs in enumerate([[sum(files, [])], [files[3], files[0] + files[4], files[1], files[1], files[2], again]]):
        where = [f"{scratch}/{k}/{name}" for name in ("table", "sightings", "quarantine")]
        for lines in runs:
            version = comments.run_load_comment_exports(spark, spark.createDataFrame(lines, SCHEMA), *where)
        assert as_rows(spark.read.parquet(version)) == want
        bad = spark.read.parquet(where[2]).select("file_id", "line_no", "reason").distinct().collect()
        assert {(r.line_no, r.reason) for r in bad} == {(9, "malformed")} and {r.file_id for r in bad} >= set(range(5))


def test_prefixed_names_are_other_names(spark):
    lines = ['<a:row Id="1"/>', '<row x:Id="5"></row>', '<row x:Id="5"/>', '<row x:Id="5" Id="6"/>', '<row Id="7" x:Text="no" Text="yes"></row>']
    got = {r.line_no: (r.reason, r.Id, r.Text) for r in parse_comment_lines(lines_df(spark, lines)).collect()}
    for k, line in enumerate(lines):
        reason, attrs = classify_comment_line(line)
        assert got[k + 1][0] == reason
        if attrs:
            assert got[k + 1][1:] == (attrs["Id"], attrs["Text"])


@pytest.mark.parametrize("job", [comments.quarantine_comment_lines, comments.comment_changes, comments.comment_versions])
def test_lines_are_parsed_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # One call reads plain rows, the other one checks whatever else a line may hold.
    assert len(re.findall(r"from_xml|XmlToStructs|xmltostructs", plan)) == 2


def test_loading_reads_parsed_lines_again(spark, data_root):
    plan = comments.load_comments(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "xml" not in plan.lower()
