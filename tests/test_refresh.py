"""Raw votes and comments through to totals per post."""

import os
import shutil
from collections import Counter

from forumlens.operators.votes import dedupe_votes
from forumlens.plans import activity, comments, votes

TABLES = ["votes", "vote_lines", "comment_dump", "comment_store"]


def rows(df):
    return {r.post_id: tuple(r)[1:] for r in df.collect()}


def test_refreshed_totals(spark, data_root, scratch):
    for t in TABLES:
        source = f"{data_root}/odd/{t}.parquet"
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{scratch}/{t}.parquet")
    new = votes.ingest_vote_lines(spark, scratch).collect()
    current = [*dedupe_votes(spark.read.parquet(f"{scratch}/votes.parquet")).collect(), *new]
    kinds = Counter((r.post_id, r.vote_type_id) for r in current)
    fresh = Counter(r.post_id for r in new)
    written = Counter()
    for r in comments.load_comments(spark, scratch).collect():
        post = r.postInfo.PostId if r.postInfo else None
        if post and post.lstrip("-").isdigit() and str(int(post)) == post and abs(int(post)) < 2**63:
            written[int(post)] += 1
    want = {p: (kinds[p, 2], kinds[p, 3], kinds[p, 5], fresh[p], written[p]) for p in {p for p, _ in kinds} | set(written)}
    assert new and rows(activity.refresh_post_totals(spark, scratch)) == want

    # The same lines as text files: the second file's lines come later.
    lines = [r.line for r in spark.read.parquet(f"{scratch}/vote_lines.parquet").orderBy("line_no").collect()]
    os.mkdir(f"{scratch}/raw")
    for name, part in (("a.csv", lines[: len(lines) // 2]), ("b.csv", lines[len(lines) // 2 :])):
        with open(f"{scratch}/raw/{name}", "w", newline="") as f:
            f.writelines(line + "\n" for line in part)
    assert rows(activity.run_refresh_post_totals(spark, scratch, vote_files=f"{scratch}/raw")) == want
    # Ingested votes count in the other jobs, and a second run appends nothing.
    assert votes.dedupe_votes(spark, scratch).count() == len(current)
    again = rows(activity.run_refresh_post_totals(spark, scratch, vote_files=f"{scratch}/raw"))
    assert again == {p: (*t[:3], 0, t[4]) for p, t in want.items()}
