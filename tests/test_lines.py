"""Line numbers across raw text files made up here."""

from forumlens.operators.comments import load_comments
from forumlens.sources.lines import read_line_table


def test_numbers_run_through_files_and_splits(spark, scratch):
    files = {"2024-02.txt": 700, "2024-01.txt": 3000, "2024-03.txt": 1}
    for name, n in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.writelines(f"{name} {i}\n" for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        got = read_line_table(spark, scratch).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in got] == list(range(1, 3702))
    assert [r.line for r in got] == [f"{name} {i}" for name in sorted(files) for i in range(files[name])]


def test_later_file_wins(spark, scratch):
    for name, text in (("b.xml", "new"), ("a.xml", "old")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(f'<comments>\n<row Id="1" Text="{text}" />\n' + ("</comments>\n" if text == "new" else "\n" * 50))
    table = load_comments(read_line_table(spark, scratch), None).collect()
    assert [(r.row_key, r.commentInfo.Text) for r in table] == [("1", "new")]
