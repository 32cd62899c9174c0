"""Vote jobs over ``votes``, ``vote_types`` and the raw ``vote_lines``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import related
from forumlens.operators import votes as ops
from forumlens.session import SORTED_ROWS, dealt_out, read_table
from forumlens.sources import tables
from forumlens.sources import votes as vote_lines


def added_votes_table(data_dir: str) -> str:
    """Where ingested votes are kept; every vote job reads them with ``votes``."""
    return f"{data_dir.rstrip('/')}/votes_added"


def vote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``votes`` and all votes ingested since."""
    votes, added = read_table(spark, data_dir, "votes"), added_votes_table(data_dir)
    if not tables.exists(spark, added):
        return votes
    return votes.unionByName(tables.read_batches(spark, added, APPENDED_SCHEMA), allowMissingColumns=True)


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_history(spark, data_dir)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_votes(_votes(spark, data_dir))


def rarest_vote_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rarest_vote_type(_votes(spark, data_dir))


def rarest_vote_type_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rarest_vote_type_distinct_posts(_votes(spark, data_dir))


def favorite_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.favorite_posts(_votes(spark, data_dir))


def favorite_posts_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.favorite_posts(_votes(spark, data_dir), distinct=True)


def votes_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.votes_per_type(_votes(spark, data_dir), read_table(spark, data_dir, "vote_types"))


def post_vote_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_vote_counts_by_type(_votes(spark, data_dir))


def dedupe_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def write_dedupe_votes(spark: SparkSession, data_dir: str, table: str) -> str:
    """Publish the deduplicated history as a new version of ``table``."""
    return tables.write_version(_current(spark, data_dir), table, "vote_id")


def post_vote_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_vote_score(_current(spark, data_dir))


def daily_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_vote_counts(_votes(spark, data_dir))


def vote_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vote_count_revisions(_votes(spark, data_dir))


def late_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_votes(_votes(spark, data_dir))


def bounty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bounty_totals(_current(spark, data_dir))


def user_favorite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_favorite_counts(_current(spark, data_dir))


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten posts whose favourite votes come most from the same users, for every post."""
    return related.related_posts(ops.votes_of_type(_current(spark, data_dir), ops.FAVORITE))


def approx_voters_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_voters_per_post(_votes(spark, data_dir))


def heavy_hitter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heavy_hitter_posts(_votes(spark, data_dir))


def quarantine_vote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_lines.quarantine_vote_lines(read_table(spark, data_dir, "vote_lines"))


def vote_line_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_lines.quarantine_reasons(read_table(spark, data_dir, "vote_lines"))


def new_votes(lines: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Valid votes from ``lines`` whose Id is not in ``known_ids.vote_id``.

    The known ids are first narrowed to those present in the batch with a
    semi-join (the batch side is small and adaptive execution broadcasts it
    when its measured size allows), and the batch is then anti-joined with
    that small set, so the full history is scanned once, one column wide.
    A batch too large for that makes the join sort the history, in parts of
    limited size.
    """
    candidates = vote_lines.first_valid_votes(lines)
    known = known_ids.select("vote_id")
    if lines.count() > SORTED_ROWS:
        known = dealt_out(known, known.count(), "vote_id")
    seen = known.join(candidates.select("vote_id"), "vote_id", "left_semi").distinct()
    return candidates.join(seen, "vote_id", "left_anti")


def ingest_vote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote rows that ingesting ``vote_lines`` appends to ``votes``."""
    return new_votes(read_table(spark, data_dir, "vote_lines"), _votes(spark, data_dir))


APPENDED_SCHEMA = vote_lines.VOTE_LINE_SCHEMA + ", loaded_at timestamp_ntz"


def append_new_votes(
    spark: SparkSession, data_dir: str, lines: DataFrame, appended_table: str, quarantine_table: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Do what ``run_ingest_vote_lines`` does with ``lines`` and return only the rows that this call appended."""
    batch_id = batch_id or tables.content_id(lines)
    known = _votes(spark, data_dir).select("vote_id").unionByName(
        tables.read_batches(spark, appended_table, APPENDED_SCHEMA).select("vote_id")
    )
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fresh = new_votes(lines, known).withColumn("loaded_at", F.lit(now).cast("timestamp_ntz"))
    tables.append_batch(vote_lines.quarantine_vote_lines(lines), quarantine_table, batch_id)
    appended = tables.append_batch(fresh, appended_table, batch_id)
    rows = tables.read_batch(spark, appended_table, batch_id)
    return rows if appended else rows.limit(0)


def run_ingest_vote_lines(
    spark: SparkSession, data_dir: str, appended_table: str, quarantine_table: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Append new votes from ``vote_lines`` to ``appended_table`` with a load time,
    and the invalid lines to ``quarantine_table``.

    With ``added_votes_table(data_dir)`` as ``appended_table`` they count in every
    vote job from then on.

    Ids already in ``votes`` or in earlier appended batches are skipped, and a
    batch id that is already committed is not written again, so a rerun after
    a stop appends nothing twice. Without a ``batch_id`` the content of the
    lines names the batch.
    """
    append_new_votes(spark, data_dir, read_table(spark, data_dir, "vote_lines"), appended_table, quarantine_table, batch_id)
    return tables.read_batches(spark, appended_table, APPENDED_SCHEMA)


# Equivalent SQL (DuckDB) for the vote jobs.
_DEDUPED_SQL = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vote_id ORDER BY loaded_at DESC, vote_type_id DESC,
             post_id DESC, user_id DESC NULLS LAST, bounty_amount DESC NULLS LAST,
             creation_time DESC) AS rn
    FROM votes) WHERE rn = 1
"""

RAREST_VOTE_TYPE_SQL = """
WITH c AS (SELECT vote_type_id, count(*) AS n FROM votes GROUP BY 1),
     w AS (SELECT vote_type_id, n FROM c ORDER BY n, vote_type_id LIMIT 1)
SELECT w.vote_type_id, w.n, list_sort(list(v.post_id)) AS post_ids
FROM w JOIN votes v USING (vote_type_id) GROUP BY w.vote_type_id, w.n
"""

RAREST_VOTE_TYPE_DISTINCT_POSTS_SQL = """
WITH p AS (SELECT DISTINCT vote_type_id, post_id FROM votes),
     c AS (SELECT vote_type_id, count(*) AS n FROM p GROUP BY 1),
     w AS (SELECT vote_type_id, n FROM c ORDER BY n, vote_type_id LIMIT 1)
SELECT w.vote_type_id, w.n, list_sort(list(p.post_id)) AS post_ids
FROM w JOIN p USING (vote_type_id) GROUP BY w.vote_type_id, w.n
"""

FAVORITE_POSTS_SQL = """
SELECT post_id FROM votes WHERE vote_type_id = 5 GROUP BY post_id HAVING count(*) > 5
ORDER BY post_id DESC
"""

FAVORITE_POSTS_DISTINCT_USERS_SQL = """
SELECT post_id FROM votes WHERE vote_type_id = 5 AND user_id IS NOT NULL
GROUP BY post_id HAVING count(DISTINCT user_id) > 5 ORDER BY post_id DESC
"""

VOTES_PER_TYPE_SQL = """
SELECT v.vote_type_id, t.name, count(*) AS n
FROM votes v LEFT JOIN vote_types t USING (vote_type_id) GROUP BY v.vote_type_id, t.name
"""

POST_VOTE_COUNTS_BY_TYPE_SQL = """
SELECT vote_type_id, post_id, count(*) AS n FROM votes GROUP BY 1, 2
"""

DEDUPE_VOTES_SQL = _DEDUPED_SQL

POST_VOTE_SCORE_SQL = f"""
WITH d AS ({_DEDUPED_SQL})
SELECT post_id, count(*) FILTER (WHERE vote_type_id = 2) AS up,
       count(*) FILTER (WHERE vote_type_id = 3) AS down,
       count(*) FILTER (WHERE vote_type_id = 2) - count(*) FILTER (WHERE vote_type_id = 3) AS score
FROM d WHERE vote_type_id IN (2, 3) GROUP BY post_id
"""

DAILY_VOTE_COUNTS_SQL = """
SELECT CAST(creation_time AS DATE) AS day, vote_type_id, count(*) AS n FROM votes GROUP BY 1, 2
"""

VOTE_COUNT_REVISIONS_SQL = """
WITH dates AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS as_of FROM votes),
     known AS (
       SELECT as_of, vote_type_id, CAST(creation_time AS DATE) AS day
       FROM dates JOIN votes ON CAST(loaded_at AS DATE) <= as_of
       QUALIFY row_number() OVER (PARTITION BY as_of, vote_id
         ORDER BY loaded_at DESC, vote_type_id DESC, post_id DESC, creation_time DESC) = 1),
     counted AS (SELECT day, vote_type_id, as_of, count(*) AS n FROM known GROUP BY ALL),
     filled AS (
       SELECT day, vote_type_id, as_of, coalesce(n, 0) AS n
       FROM (SELECT DISTINCT day, vote_type_id FROM counted) CROSS JOIN dates
       LEFT JOIN counted USING (day, vote_type_id, as_of))
SELECT * FROM (
  SELECT *, n - coalesce(lag(n) OVER (PARTITION BY day, vote_type_id ORDER BY as_of), 0) AS change FROM filled)
WHERE change <> 0
"""

LATE_VOTES_SQL = """
SELECT vote_id, post_id, vote_type_id, creation_time, loaded_at,
       CAST(floor(date_diff('microsecond', creation_time, loaded_at) / 1000000) AS BIGINT) AS lag_seconds
FROM votes WHERE loaded_at > creation_time + INTERVAL 24 HOUR
"""

BOUNTY_TOTALS_SQL = f"""
WITH d AS ({_DEDUPED_SQL})
SELECT post_id,
       CAST(coalesce(sum(bounty_amount) FILTER (WHERE vote_type_id = 8), 0) AS BIGINT) AS started,
       CAST(coalesce(sum(bounty_amount) FILTER (WHERE vote_type_id = 9), 0) AS BIGINT) AS closed
FROM d WHERE vote_type_id IN (8, 9) GROUP BY post_id
"""

USER_FAVORITE_COUNTS_SQL = f"""
WITH d AS ({_DEDUPED_SQL})
SELECT user_id, count(*) AS favorites, count(DISTINCT post_id) AS posts
FROM d WHERE vote_type_id = 5 AND user_id IS NOT NULL GROUP BY user_id
"""

RELATED_POSTS_SQL = f"""
WITH d AS ({_DEDUPED_SQL}),
     f AS (SELECT DISTINCT post_id, user_id FROM d WHERE vote_type_id = 5 AND user_id IS NOT NULL),
     s AS (SELECT post_id, count(*) AS users FROM f GROUP BY post_id),
     c AS (SELECT a.post_id, b.post_id AS related_post_id, count(*) AS common_users
           FROM f a JOIN f b ON a.user_id = b.user_id AND a.post_id <> b.post_id GROUP BY ALL),
     r AS (SELECT c.*, common_users / (x.users + y.users - common_users) AS similarity
           FROM c JOIN s x ON x.post_id = c.post_id JOIN s y ON y.post_id = c.related_post_id)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, common_users DESC, related_post_id) AS rank,
       related_post_id, common_users, similarity
FROM r QUALIFY rank <= 10
"""

HEAVY_HITTER_POSTS_SQL = """
SELECT post_id, count(*) AS n FROM votes GROUP BY post_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM votes)
"""

_VOTE_LINES_PARSED_SQL = r"""
  SELECT line_no, line, t, f,
         CASE WHEN trim(t, ' \t') = '' THEN 'blank'
              WHEN t = 'Id,PostId,VoteTypeId,UserId,CreationTime' THEN 'header'
              WHEN len(f) >= 5
               AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
               AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL))
               AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
               AND TRY_STRPTIME(f[5], '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL
              THEN 'valid' ELSE 'invalid' END AS kind
  FROM (SELECT line_no, line, t, string_split(t, ',') AS f
        FROM (SELECT line_no, line,
                     CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
              FROM vote_lines))
"""

QUARANTINE_VOTE_LINES_SQL = f"""
SELECT line_no, line FROM ({_VOTE_LINES_PARSED_SQL}) WHERE kind = 'invalid'
"""

INGEST_VOTE_LINES_SQL = f"""
WITH p AS ({_VOTE_LINES_PARSED_SQL}),
     v AS (SELECT line_no, CAST(f[1] AS BIGINT) AS vote_id, CAST(f[2] AS BIGINT) AS post_id,
                  CAST(f[3] AS INTEGER) AS vote_type_id, TRY_CAST(nullif(f[4], '') AS BIGINT) AS user_id,
                  CAST(strptime(f[5], '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AS creation_time
           FROM p WHERE kind = 'valid'),
     first AS (SELECT * EXCLUDE (rn) FROM (
                 SELECT *, row_number() OVER (PARTITION BY vote_id ORDER BY line_no) AS rn FROM v)
               WHERE rn = 1)
SELECT vote_id, post_id, vote_type_id, user_id, creation_time FROM first
WHERE vote_id NOT IN (SELECT vote_id FROM votes)
"""

FAVORITE_POSTS_STREAM_SQL = """
SELECT post_id, count(*) AS n FROM votes WHERE vote_type_id = 5 GROUP BY post_id HAVING count(*) > 5
"""

HOURLY_VOTE_COUNTS_SQL = """
SELECT date_trunc('hour', creation_time) AS window_start, vote_type_id, count(*) AS n,
       count(*) FILTER (WHERE loaded_at >= date_trunc('hour', creation_time) + INTERVAL 3 HOUR) AS n_late
FROM votes GROUP BY 1, 2
"""
