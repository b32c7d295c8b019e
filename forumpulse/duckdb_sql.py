"""The batch jobs restated as DuckDB SQL, to cross-check the Spark plans.

Each constant is one self-contained query over the forum tables registered as views
under their own names (``log_messages``, ``log_files``, ``forum_sections``,
``forum_posts``). The statements follow the rules directly, row by row (join every
visit to every post, then count), so they share no plan shape with the Spark jobs,
which count before joining. The line pattern is the same grammar written for RE2,
which lacks possessive quantifiers.
"""

from __future__ import annotations

# A quoted field for RE2: plain characters, or backslash runs followed by a quote or a
# plain character; so the field ends at the first quote not preceded by a backslash.
_QUOTED_RE2 = r'"((?:[^"\\]|\\+"|\\+[^"\\])*)"'

LINE_PATTERN_RE2 = (
    r"(?s)^.*?(\S*) (\S+) (\S+) (\[[^\]]+\]) "
    + _QUOTED_RE2
    + r" ([0-9]{3}) (\S+) "
    + _QUOTED_RE2
    + " "
    + _QUOTED_RE2
    + r".*$"
)

_QUAD = r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})$"
_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

_FIELDS = ("host", "ident", "remote_user", "time_raw", "request", "status", "bytes_sent", "referer", "user_agent")


def _field(i: int, name: str) -> str:
    return f"CASE WHEN is_parsed THEN regexp_extract(line, '{LINE_PATTERN_RE2}', {i}) END AS {name}"


def _records_ctes(source: str, keys: str) -> str:
    """CTEs ``lines`` and ``records`` from a source select giving ``keys`` and ``line``."""
    fields = ",\n    ".join(_field(i + 1, n) for i, n in enumerate(_FIELDS))
    return f"""
lines AS ({source}),
marked AS (
  SELECT *, coalesce(regexp_matches(line, '{LINE_PATTERN_RE2}'), false) AS is_parsed FROM lines
),
raw_records AS (
  SELECT {keys}, line, is_parsed,
    {fields}
  FROM marked
),
records AS (
  SELECT * EXCLUDE (host), nullif(regexp_extract(host, '{_QUAD}', 1), '') AS client_ip FROM raw_records
)"""


_MESSAGE_LINES = (
    'SELECT "partition", "offset", "timestamp" AS arrival, '
    "replace(replace(decode(value), chr(13), ''), chr(10), '') AS line FROM log_messages"
)
_MESSAGE_KEYS = '"partition", "offset", arrival'

_FILE_LINES = "SELECT file_path, line_no, replace(replace(line, chr(13), ''), chr(10), '') AS line FROM log_files"
_FILE_KEYS = "file_path, line_no"


def _facts_ctes(keys: str) -> str:
    """CTEs ``derived`` (every parsed record with time and ids) and ``facts`` (status 200)."""
    return f"""
requests AS (
  SELECT *,
    CASE WHEN len(string_split(rtrim(request, ' '), ' ')) = 3
         THEN string_split(rtrim(request, ' '), ' ')[2] END AS uri,
    nullif(regexp_extract(time_raw, '^\\[([^ ]*) ', 1), '') AS time_text
  FROM records WHERE is_parsed
),
derived AS (
  SELECT *,
    CASE WHEN regexp_matches(time_text, '{_TIME_SHAPE}')
          AND list_position({_MONTHS}, lower(substr(time_text, 4, 3))) > 0
          AND try_cast(substr(time_text, 19, 2) AS INTEGER) <= 59
         THEN try(make_timestamp(
           try_cast(substr(time_text, 8, 4) AS BIGINT),
           list_position({_MONTHS}, lower(substr(time_text, 4, 3))),
           try_cast(substr(time_text, 1, 2) AS BIGINT),
           try_cast(substr(time_text, 13, 2) AS BIGINT),
           try_cast(substr(time_text, 16, 2) AS BIGINT),
           try_cast(substr(time_text, 19, 2) AS DOUBLE))) END AS event_ts,
    coalesce(regexp_extract(uri, 'forumdisplay&fid=([0-9]+)', 1), '') AS sec_raw,
    coalesce(regexp_extract(uri, 'tid=([0-9]+)', 1), '') AS art_raw
  FROM requests
),
flagged AS (
  SELECT *, (event_ts IS NULL OR (sec_raw = '' AND art_raw = '')) AS ph FROM derived WHERE status = '200'
),
facts AS (
  SELECT {keys}, event_ts, ph,
    CASE WHEN ph THEN '0.0.0.0' ELSE client_ip END AS client_ip,
    CASE WHEN ph THEN '0000-00-00 00:00:00' ELSE strftime(event_ts, '%Y-%m-%d %H:%M:%S') END AS visit_time,
    CASE WHEN ph THEN '0' ELSE sec_raw END AS section_id,
    CASE WHEN ph THEN '0' ELSE art_raw END AS article_id
  FROM flagged
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


MESSAGE_FACTS = _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS), _facts_ctes(_MESSAGE_KEYS))
FILE_FACTS = _with(_records_ctes(_FILE_LINES, _FILE_KEYS), _facts_ctes(_FILE_KEYS))


def _windowed(
    length_s: int, slide_s: int | None = None, source: str = "facts", where: str = "TRUE", ts: str = "event_ts", start_s: int = 0
) -> str:
    """CTE ``fw``: facts with a ``time`` (window end text) per containing window of ``ts``; ``start_s`` moves tumbling windows."""
    if slide_s is None or slide_s == length_s:
        return f"""
fw AS (
  SELECT *, strftime(make_timestamp(CAST((floor((epoch({ts}) - {start_s}) / {length_s}) * {length_s} + {start_s + length_s}) * 1000000 AS BIGINT)),
                     '%Y-%m-%d %H:%M:%S') AS time
  FROM {source} WHERE {ts} IS NOT NULL AND {where}
)"""
    copies = -(-length_s // slide_s)
    return f"""
fw AS (
  SELECT * EXCLUDE (k, last_start),
    strftime(make_timestamp(CAST((last_start - k * {slide_s} + {length_s}) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS time
  FROM (
    SELECT *, floor(epoch({ts}) / {slide_s}) * {slide_s} AS last_start
    FROM {source} WHERE {ts} IS NOT NULL AND {where}
  ), range({copies}) AS r(k)
  WHERE epoch({ts}) < last_start - k * {slide_s} + {length_s}
)"""


def _hot_sections_body(top: int = 10) -> str:
    return f"""
sec_counts AS (
  SELECT fw.section_id, s.name, count(*) AS sum, fw.time
  FROM fw JOIN forum_sections s ON try_cast(fw.section_id AS BIGINT) = s.fid
  WHERE fw.section_id <> ''
  GROUP BY fw.section_id, s.name, fw.time
),
hot_sec AS (
  SELECT section_id, name, sum, time FROM (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, section_id, name) AS rn FROM sec_counts
  ) WHERE rn <= {top}
)"""


def _hot_articles_body(top: int = 10, posts: str = "forum_posts") -> str:
    return f"""
art_counts AS (
  SELECT fw.article_id, p.subject, count(*) AS sum, fw.time
  FROM fw JOIN {posts} p ON try_cast(fw.article_id AS BIGINT) = p.tid
  WHERE fw.article_id <> ''
  GROUP BY fw.article_id, p.subject, fw.time
),
hot_art AS (
  SELECT article_id, subject, sum, time FROM (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, article_id, subject) AS rn FROM art_counts
  ) WHERE rn <= {top}
)"""


_CLIENT_BODY = """
cli AS (
  SELECT client_ip, count(*) AS sum, time FROM fw
  WHERE section_id <> '' OR article_id <> ''
  GROUP BY client_ip, time
)"""

_TAGGED = """
SELECT 'hot_section' AS report, section_id AS id, name AS title, CAST(sum AS BIGINT) AS sum, time FROM hot_sec
UNION ALL
SELECT 'hot_article', article_id, subject, CAST(sum AS BIGINT), time FROM hot_art
UNION ALL
SELECT 'client_ip_access', client_ip, CAST(NULL AS VARCHAR), CAST(sum AS BIGINT), time FROM cli"""


def _tagged_reports(
    length_s: int,
    slide_s: int | None = None,
    where: str = "TRUE",
    facts_ctes: str | None = None,
    ts: str = "event_ts",
    last_end: str | None = None,
    start_s: int = 0,
) -> str:
    """Tagged rows of the three reports; ``last_end`` (SQL timestamp) keeps windows ending by then."""
    body = (
        (facts_ctes or MESSAGE_FACTS)
        + ","
        + _windowed(length_s, slide_s, where=where, ts=ts, start_s=start_s).strip("\n")
        + ","
        + _hot_sections_body().strip("\n")
        + ","
        + _hot_articles_body().strip("\n")
        + ","
        + _CLIENT_BODY.strip("\n")
    )
    if last_end is None:
        return body + _TAGGED
    return body + f"\nSELECT * FROM ({_TAGGED}\n) WHERE strptime(time, '%Y-%m-%d %H:%M:%S') <= {last_end}"


_POSITION = '"partition", "offset"'

# Lines and records --------------------------------------------------------------------------

MESSAGE_LOG_LINES_SQL = f"SELECT {_POSITION}, arrival, line FROM ({_MESSAGE_LINES})"

STRUCTURE_ACCESS_LOG_SQL = (
    _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS))
    + f"\nSELECT {_POSITION}, client_ip, ident, remote_user, time_raw, request, status, bytes_sent, referer, user_agent,"
    " is_parsed FROM records"
)

DROP_MALFORMED_SQL = (
    _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS))
    + f"\nSELECT {_POSITION}, client_ip, ident, remote_user, time_raw, request, status, bytes_sent, referer, user_agent"
    " FROM records WHERE is_parsed"
)

MALFORMED_LINE_QUARANTINE_SQL = (
    _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS)) + f"\nSELECT {_POSITION}, arrival, line FROM records WHERE NOT is_parsed"
)

SUCCESSFUL_REQUESTS_SQL = (
    _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS))
    + f"\nSELECT {_POSITION}, client_ip, time_raw, request, status FROM records WHERE is_parsed AND status = '200'"
)

SPLIT_REQUESTS_SQL = (
    _with(_records_ctes(_MESSAGE_LINES, _MESSAGE_KEYS))
    + f"""
SELECT {_POSITION}, request,
  CASE WHEN len(p) = 3 THEN p[1] END AS method,
  CASE WHEN len(p) = 3 THEN p[2] END AS uri,
  CASE WHEN len(p) = 3 THEN p[3] END AS protocol
FROM (SELECT *, string_split(rtrim(request, ' '), ' ') AS p FROM records WHERE is_parsed)"""
)

NORMALIZE_LOG_TIMES_SQL = (
    MESSAGE_FACTS
    + f"\nSELECT {_POSITION}, time_raw, event_ts, strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS visit_time FROM derived"
)

TAG_SECTION_IDS_SQL = MESSAGE_FACTS + f"\nSELECT {_POSITION}, uri, sec_raw AS section_id FROM derived"

TAG_ARTICLE_IDS_SQL = MESSAGE_FACTS + f"\nSELECT {_POSITION}, uri, art_raw AS article_id FROM derived"

# Facts -----------------------------------------------------------------------------------------

VISIT_FACTS_SQL = (
    MESSAGE_FACTS + f"\nSELECT {_POSITION}, client_ip, visit_time, section_id, article_id, event_ts FROM facts"
)

_VISIT_COLUMNS = f"{_POSITION}, client_ip, section_id, article_id, event_ts"

SECTION_VISITS_SQL = MESSAGE_FACTS + f"\nSELECT {_VISIT_COLUMNS} FROM facts WHERE section_id <> ''"
ARTICLE_VISITS_SQL = MESSAGE_FACTS + f"\nSELECT {_VISIT_COLUMNS} FROM facts WHERE article_id <> ''"
CONTENT_VISITS_SQL = MESSAGE_FACTS + f"\nSELECT {_VISIT_COLUMNS} FROM facts WHERE section_id <> '' OR article_id <> ''"

PARSE_QUALITY_COUNTS_SQL = (
    MESSAGE_FACTS
    + """
SELECT
  (SELECT count(*) FROM lines) AS lines,
  (SELECT count(*) FROM lines WHERE line IS NULL) AS null_lines,
  (SELECT count(*) FROM records WHERE is_parsed) AS parsed,
  (SELECT count(*) FROM records WHERE is_parsed AND status = '200') AS status_200,
  (SELECT count(*) FROM facts) AS facts,
  (SELECT count(*) FROM facts WHERE client_ip = '0.0.0.0' AND section_id = '0' AND article_id = '0') AS placeholder_facts,
  (SELECT count(*) FROM facts WHERE event_ts IS NULL) AS null_time_facts,
  (SELECT count(*) FROM facts WHERE client_ip IS NULL) AS null_ip_facts"""
)

FILE_VISIT_FACTS_SQL = (
    FILE_FACTS + "\nSELECT file_path, line_no, client_ip, visit_time, section_id, article_id, event_ts FROM facts"
)

JOIN_SECTION_NAMES_SQL = (
    MESSAGE_FACTS
    + f"""
SELECT f."partition", f."offset", f.client_ip, f.section_id, f.event_ts, s.name
FROM facts f JOIN forum_sections s ON try_cast(f.section_id AS BIGINT) = s.fid
WHERE f.section_id <> ''"""
)

JOIN_ARTICLE_TITLES_SQL = (
    MESSAGE_FACTS
    + f"""
SELECT f."partition", f."offset", p.pid, f.client_ip, f.article_id, f.event_ts, p.subject
FROM facts f JOIN forum_posts p ON try_cast(f.article_id AS BIGINT) = p.tid
WHERE f.article_id <> ''"""
)

# Windows ----------------------------------------------------------------------------------------


def _window_rows(length_s: int, slide_s: int | None = None) -> str:
    return (
        MESSAGE_FACTS
        + ","
        + _windowed(length_s, slide_s).strip("\n")
        + f"""
SELECT {_POSITION}, event_ts,
  strptime(time, '%Y-%m-%d %H:%M:%S') - INTERVAL ({length_s}) SECOND AS window_start,
  strptime(time, '%Y-%m-%d %H:%M:%S') AS window_end
FROM fw"""
    )


TUMBLING_WINDOWS_SQL = _window_rows(10)
SLIDING_WINDOWS_SQL = _window_rows(10, 5)

GAPPED_WINDOWS_SQL = (
    MESSAGE_FACTS
    + f"""
SELECT {_POSITION}, event_ts, make_timestamp(CAST((e - 5) * 1000000 AS BIGINT)) AS window_start,
  make_timestamp(CAST(e * 1000000 AS BIGINT)) AS window_end
FROM (SELECT *, floor(epoch(event_ts) / 10) * 10 + 10 AS e FROM facts WHERE event_ts IS NOT NULL)
WHERE epoch(event_ts) >= e - 5"""
)

STAMP_REPORTS_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(10).strip("\n")
    + """
SELECT DISTINCT strptime(time, '%Y-%m-%d %H:%M:%S') - INTERVAL 10 SECOND AS window_start,
  strptime(time, '%Y-%m-%d %H:%M:%S') AS window_end, time
FROM fw"""
)

WINDOW_VISIT_COUNTS_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(10).strip("\n")
    + """
SELECT time, 'section' AS kind, section_id AS item, count(*) AS sum FROM fw WHERE section_id <> '' GROUP BY ALL
UNION ALL
SELECT time, 'article', article_id, count(*) FROM fw WHERE article_id <> '' GROUP BY ALL
UNION ALL
SELECT time, 'client', client_ip, count(*) FROM fw WHERE section_id <> '' OR article_id <> '' GROUP BY ALL"""
)

# Counts and reports -----------------------------------------------------------------------------

SECTION_COUNTS_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _hot_sections_body().strip("\n")
    + "\nSELECT time, section_id, name, sum FROM sec_counts"
)

ARTICLE_COUNTS_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _hot_articles_body().strip("\n")
    + "\nSELECT time, article_id, subject, sum FROM art_counts"
)

CLIENT_COUNTS_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _CLIENT_BODY.strip("\n")
    + "\nSELECT time, client_ip, sum FROM cli"
)

TOP_K_PER_WINDOW_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _hot_articles_body().strip("\n")
    + """
SELECT time, article_id, subject, sum, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, article_id, subject) AS rn FROM art_counts
) WHERE rn <= 3"""
)

ORDER_CLIENTS_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _CLIENT_BODY.strip("\n")
    + """
SELECT time, client_ip, sum,
  CAST(row_number() OVER (PARTITION BY time ORDER BY sum DESC, client_ip ASC NULLS LAST) AS INTEGER) AS position
FROM cli"""
)

HOT_SECTIONS_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _hot_sections_body().strip("\n")
    + "\nSELECT section_id, name, sum, time FROM hot_sec"
)

HOT_ARTICLES_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _hot_articles_body().strip("\n")
    + "\nSELECT article_id, subject, sum, time FROM hot_art"
)

HOT_ARTICLES_DISTINCT_TITLES_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(10).strip("\n")
    + ",\ndistinct_posts AS (SELECT DISTINCT tid, subject FROM forum_posts),"
    + _hot_articles_body(posts="distinct_posts").strip("\n")
    + "\nSELECT article_id, subject, sum, time FROM hot_art"
)

CLIENT_ACTIVITY_SQL = (
    MESSAGE_FACTS + "," + _windowed(10).strip("\n") + "," + _CLIENT_BODY.strip("\n")
    + "\nSELECT client_ip, sum, time FROM cli"
)

DAILY_FORUM_REPORTS_SQL = _tagged_reports(86400)
SLIDING_FORUM_REPORTS_SQL = _tagged_reports(10, 5)
REPORTS_WITHOUT_PLACEHOLDER_SQL = _tagged_reports(10, where="NOT ph")

APPROX_DISTINCT_CLIENTS_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(3600).strip("\n")
    + """
SELECT time, count(DISTINCT client_ip) AS distinct_clients, count(*) AS facts FROM fw
WHERE section_id <> '' OR article_id <> ''
GROUP BY time"""
)

# Streams (windows the watermark has closed) and backfills ------------------------------------

_EVENT_CLOSE = "(SELECT max(event_ts) FROM facts) - INTERVAL 10 SECOND"

FORUM_TRAFFIC_STREAM_SQL = _tagged_reports(10, last_end=_EVENT_CLOSE)
FORUM_TRAFFIC_SLIDING_STREAM_SQL = _tagged_reports(10, 5, last_end=_EVENT_CLOSE)
FORUM_TRAFFIC_ARRIVAL_STREAM_SQL = _tagged_reports(
    10, ts="arrival", last_end="(SELECT max(\"timestamp\") FROM log_messages)::TIMESTAMP"
)
FORUM_TRAFFIC_FILE_STREAM_SQL = _tagged_reports(10, facts_ctes=FILE_FACTS, last_end=_EVENT_CLOSE)
FORUM_TRAFFIC_BACKFILL_SQL = _tagged_reports(10, facts_ctes=FILE_FACTS)

# Sources ----------------------------------------------------------------------------------------

JDBC_SECTION_SCAN_SQL = "SELECT fid, name FROM forum_sections"
JDBC_POST_SCAN_SQL = "SELECT pid, tid, subject FROM forum_posts"
FILE_LOG_SOURCE_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM log_files"
JDBC_REPORT_APPEND_SQL = (
    MESSAGE_FACTS + "," + _windowed(86400).strip("\n") + "," + _hot_articles_body().strip("\n")
    + "\nSELECT article_id, subject, sum, time FROM hot_art"
)
KAFKA_LOG_SOURCE_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM log_messages'

SECTION_GROUP_VISITS_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(86400).strip("\n")
    + """,
tree AS (
  WITH RECURSIVE up(fid, node, parent) AS (
    SELECT fid, fid, fup FROM forum_sections
    UNION
    SELECT up.fid, s.fid, s.fup FROM up JOIN forum_sections s ON up.parent = s.fid WHERE up.parent <> 0
  )
  SELECT f.fid, up.node AS root_fid, s.name AS root_name
  FROM forum_sections f LEFT JOIN up ON up.fid = f.fid AND up.parent = 0 LEFT JOIN forum_sections s ON s.fid = up.node
)
SELECT fw.time, t.root_fid AS group_id, t.root_name AS group_name, CAST(count(*) AS BIGINT) AS sum
FROM fw JOIN tree t ON try_cast(fw.section_id AS BIGINT) = t.fid
WHERE fw.section_id <> ''
GROUP BY fw.time, t.root_fid, t.root_name"""
)

CRAWLER_SHARE_SQL = (
    MESSAGE_FACTS + "," + _windowed(3600, where="NOT ph").strip("\n") + "," + _CLIENT_BODY.strip("\n")
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, client_ip ASC NULLS LAST) AS rn,
         sum(sum) OVER (PARTITION BY time) AS facts
  FROM cli
)
SELECT time, client_ip AS top_client, CAST(sum AS BIGINT) AS top_visits, CAST(facts AS BIGINT) AS facts,
       round(sum / facts, 6) AS share
FROM ranked WHERE rn = 1"""
)

HOT_ARTICLES_PER_SECTION_SQL = (
    MESSAGE_FACTS
    + ","
    + _windowed(86400).strip("\n")
    + """,
joined AS (
  SELECT fw.time, p.fid, fw.article_id, p.subject, CAST(count(*) AS BIGINT) AS sum
  FROM fw JOIN forum_posts p ON try_cast(fw.article_id AS BIGINT) = p.tid
  WHERE fw.article_id <> ''
  GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY time, fid ORDER BY sum DESC, article_id, subject) AS rn FROM joined
)
SELECT n.time, n.fid, s.name, n.article_id, n.subject, n.sum
FROM numbered n LEFT JOIN forum_sections s ON s.fid = n.fid WHERE n.rn <= 10"""
)

HOURLY_FAILED_REQUESTS_SQL = (
    MESSAGE_FACTS
    + """,
failed AS (SELECT event_ts, substr(status, 1, 1) || 'xx' AS status_class FROM derived WHERE status <> '200'),"""
    + _windowed(3600, source="failed").strip("\n")
    + "\nSELECT time, status_class, count(*) AS requests FROM fw GROUP BY time, status_class"
)


CLIENT_SESSIONS_SQL = _with(MESSAGE_FACTS.removeprefix("WITH "), """
visits AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM facts WHERE NOT ph AND client_ip IS NOT NULL
  WINDOW w AS (PARTITION BY client_ip ORDER BY event_ts, "partition", "offset")
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY event_ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS n
  FROM visits
)""") + """
SELECT client_ip, min(event_ts), max(event_ts), count(*),
  count(DISTINCT nullif(article_id, '')), count(DISTINCT nullif(section_id, ''))
FROM numbered GROUP BY client_ip, n
"""

NEXT_ARTICLES_SQL = _with(MESSAGE_FACTS.removeprefix("WITH "), """
visits AS (
  SELECT *, try_cast(article_id AS BIGINT) AS tid FROM facts
  WHERE NOT ph AND client_ip IS NOT NULL AND try_cast(article_id AS BIGINT) IN (SELECT tid FROM forum_posts)
),
steps AS (
  SELECT client_ip, tid, event_ts, lead(tid) OVER w AS next_tid, lead(event_ts) OVER w AS next_ts
  FROM visits WINDOW w AS (PARTITION BY client_ip ORDER BY event_ts, "partition", "offset")
),
pairs AS (
  SELECT tid, next_tid, count(DISTINCT client_ip) AS readers FROM steps
  WHERE next_tid <> tid AND next_ts - event_ts <= INTERVAL 30 MINUTE GROUP BY tid, next_tid
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY readers DESC, next_tid) AS rank FROM pairs)""") + """
SELECT tid, rank, next_tid, readers FROM ranked WHERE rank <= 10
"""

RISING_ARTICLES_SQL = _with(MESSAGE_FACTS.removeprefix("WITH "), """
visits AS (SELECT CAST(event_ts AS DATE) AS day, try_cast(article_id AS BIGINT) AS tid FROM facts WHERE NOT ph),
counts AS (
  SELECT day, tid, count(*) AS visits FROM visits WHERE tid IN (SELECT tid FROM forum_posts) GROUP BY day, tid
),
rises AS (
  SELECT c.day, c.tid, c.visits, coalesce(p.visits, 0) AS before
  FROM counts c LEFT JOIN counts p ON p.tid = c.tid AND p.day = c.day - 1
  WHERE c.day - 1 IN (SELECT day FROM visits)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits - before DESC, tid) AS rank FROM rises WHERE visits > before
)""") + """
SELECT strftime(day + 1, '%Y-%m-%d %H:%M:%S'), rank, tid,
  (SELECT arg_min(subject, pid) FROM forum_posts p WHERE p.tid = r.tid AND is_first = 1), visits, before, visits - before
FROM ranked r WHERE rank <= 10
"""

SECTION_ACTIVITY_SQL = _with(MESSAGE_FACTS.removeprefix("WITH "), """
visits AS (
  SELECT CAST(event_ts AS DATE) AS day, try_cast(section_id AS BIGINT) AS fid, try_cast(article_id AS BIGINT) AS tid
  FROM facts WHERE NOT ph
),
by_section AS (SELECT day, fid, count(*) AS n FROM visits GROUP BY day, fid),
by_article AS (
  SELECT day, h.fid, count(*) AS n FROM visits v JOIN (SELECT DISTINCT tid, fid FROM forum_posts) h ON h.tid = v.tid
  GROUP BY day, h.fid
),
posted AS (
  SELECT CAST(make_timestamp((dateline + 28800) * 1000000) AS DATE) AS day, fid,
    count(*) FILTER (WHERE is_first = 1) AS threads, count(*) FILTER (WHERE is_first IS DISTINCT FROM 1) AS replies
  FROM forum_posts GROUP BY ALL
)""") + """
SELECT strftime(d.day + 1, '%Y-%m-%d %H:%M:%S'), s.fid, s.name,
  coalesce(v.n, 0), coalesce(a.n, 0), coalesce(p.threads, 0), coalesce(p.replies, 0)
FROM (SELECT DISTINCT day FROM visits) d CROSS JOIN forum_sections s
LEFT JOIN by_section v ON v.day = d.day AND v.fid = s.fid
LEFT JOIN by_article a ON a.day = d.day AND a.fid = s.fid
LEFT JOIN posted p ON p.day = d.day AND p.fid = s.fid
"""

WATERMARK_DELAY_PROFILE_SQL = _with(MESSAGE_FACTS.removeprefix("WITH "), """
lags AS (
  SELECT CAST(floor((epoch(max(event_ts) OVER (ORDER BY arrival)) - epoch(event_ts)) / 60) AS BIGINT) AS lag_minutes
  FROM facts WHERE event_ts IS NOT NULL
),
counts AS (SELECT lag_minutes, count(*) AS n FROM lags GROUP BY lag_minutes)""") + """
SELECT lag_minutes, n, sum(n) OVER (ORDER BY lag_minutes) / (SELECT sum(n) FROM counts) FROM counts
"""

# Stored summaries and comparisons over time ------------------------------------------------------

REPORT_ROLLUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{span}' AS span, * FROM ({_tagged_reports(length, start_s=start)})"
    for span, length, start in (("hour", 3600, 0), ("day", 86400, 0), ("week", 7 * 86400, 4 * 86400))
)

_NAMED = "named AS (SELECT * FROM facts WHERE NOT ph AND client_ip IS NOT NULL)"

# Exact visitors of any two sections over all days; the job estimates them.
SECTION_VISITORS_SQL = f"""{MESSAGE_FACTS}, {_NAMED},
v AS (SELECT DISTINCT s.fid, n.client_ip FROM named n JOIN forum_sections s ON try_cast(n.section_id AS BIGINT) = s.fid),
c AS (SELECT fid, count(*) AS n FROM v GROUP BY fid),
b AS (SELECT x.fid AS a, y.fid AS b, count(*) AS n FROM v x JOIN v y ON x.client_ip = y.client_ip AND x.fid < y.fid GROUP BY ALL)
SELECT x.fid, y.fid, x.n, y.n, x.n + y.n - coalesce(b.n, 0), coalesce(b.n, 0)
FROM c x JOIN c y ON x.fid < y.fid LEFT JOIN b ON b.a = x.fid AND b.b = y.fid"""

READERS_WHO_REPLY_SQL = f"""{MESSAGE_FACTS}, {_NAMED},
visits AS (
  SELECT DISTINCT p.fid, n.client_ip, try_cast(n.article_id AS BIGINT) AS tid, n.event_ts
  FROM named n JOIN forum_posts p ON try_cast(n.article_id AS BIGINT) = p.tid
),
answers AS (
  SELECT *, EXISTS (
    SELECT 1 FROM reply_log r WHERE r.tid = v.tid AND r.useip = v.client_ip
      AND r.dateline + 28800 BETWEEN epoch(v.event_ts) AND epoch(v.event_ts) + 1800) AS answered
  FROM visits v
)
SELECT fid, count(DISTINCT client_ip), count(DISTINCT client_ip) FILTER (WHERE answered),
  count(DISTINCT client_ip) FILTER (WHERE answered) / count(DISTINCT client_ip)
FROM answers GROUP BY fid"""

VISITOR_RETENTION_SQL = f"""{MESSAGE_FACTS}, {_NAMED},
days AS (SELECT DISTINCT client_ip, CAST(event_ts AS DATE) AS day FROM named),
firsts AS (SELECT client_ip, min(day) AS first_day FROM days GROUP BY client_ip),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day),
grid AS (
  SELECT first_day, n, CAST(k AS INTEGER) AS later
  FROM sizes, range(1000) AS r(k) WHERE first_day + CAST(k AS INTEGER) <= (SELECT max(day) FROM days)
)
SELECT g.first_day, g.later, count(d.client_ip), count(d.client_ip) / g.n
FROM grid g LEFT JOIN (SELECT * FROM days JOIN firsts USING (client_ip)) d ON d.first_day = g.first_day AND d.day = g.first_day + g.later
GROUP BY g.first_day, g.later, g.n"""

BROKEN_LINKS_SQL = f"""{MESSAGE_FACTS}
SELECT referer, uri, count(*), count(DISTINCT client_ip), max(event_ts)
FROM derived WHERE status = '404' AND uri IS NOT NULL AND referer NOT IN ('', '-') GROUP BY referer, uri"""

LOG_DELIVERY_AUDIT_SQL = """
WITH paths AS (SELECT DISTINCT file_path FROM log_files),
texts AS (
  SELECT file_path, encode(line) AS text, 1 AS n, 0 AS m FROM (SELECT DISTINCT file_path, line_no, line FROM log_files)
  UNION ALL
  SELECT p.file_path, s.value, 0, 1 FROM shipped_messages s LEFT JOIN paths p ON s.key = encode(p.file_path) WHERE s.topic = 'access-log'
),
counted AS (SELECT file_path, text, sum(n) AS n, sum(m) AS m, file_path IS NOT NULL AND text IS NOT NULL AS known FROM texts GROUP BY ALL)
SELECT file_path, sum(n), sum(m), sum(CASE WHEN known THEN greatest(n - m, 0) ELSE 0 END), sum(CASE WHEN known THEN greatest(m - n, 0) ELSE 0 END)
FROM counted GROUP BY file_path"""

UNUSUAL_HOURS_SQL = """
WITH known AS (
  SELECT section_id, CAST(epoch(hour) // 3600 AS BIGINT) AS hour_no, sum(visits) AS visits
  FROM (SELECT DISTINCT node, section_id, hour, visits FROM section_history WHERE visits >= 0) GROUP BY ALL
),
counted AS (SELECT * FROM known UNION ALL SELECT NULL, hour_no, sum(visits) FROM known GROUP BY hour_no),
hours AS (SELECT unnest(range(CAST(min(epoch(hour)) // 3600 AS BIGINT), CAST(max(epoch(hour)) // 3600 AS BIGINT) + 1)) AS hour_no FROM section_history),
filled AS (
  SELECT s.section_id, h.hour_no, coalesce(c.visits, 0) AS visits
  FROM (SELECT DISTINCT section_id FROM counted) s CROSS JOIN hours h
  LEFT JOIN counted c ON c.section_id IS NOT DISTINCT FROM s.section_id AND c.hour_no = h.hour_no
),
expected AS (SELECT *, median(visits) OVER (PARTITION BY section_id, hour_no % 168) AS expected FROM filled),
judged AS (SELECT *, median(abs(visits - expected)) OVER (PARTITION BY section_id, hour_no % 168) AS deviation FROM expected)
SELECT section_id, make_timestamp(CAST(hour_no * 3600000000 AS BIGINT)), visits, expected, deviation
FROM judged WHERE abs(visits - expected) > 6 * greatest(deviation, sqrt(expected), 1)"""

# Every article's score at every full hour; the job ranks them without computing them all.
ARTICLE_SCORES_SQL = f"""{MESSAGE_FACTS},
visits AS (
  SELECT try_cast(article_id AS BIGINT) AS tid, epoch(event_ts) AS s FROM facts
  WHERE NOT ph AND try_cast(article_id AS BIGINT) IN (SELECT tid FROM forum_posts)
),
hours AS (SELECT CAST(unnest(range(CAST(ceil(min(s) / 3600) AS BIGINT), CAST(ceil(max(s) / 3600) AS BIGINT) + 1)) AS BIGINT) AS full_hour FROM visits),
scores AS (SELECT full_hour, tid, sum(pow(2, (s - full_hour * 3600) / 21600)) AS score FROM hours JOIN visits ON s <= full_hour * 3600 GROUP BY full_hour, tid)
SELECT strftime(make_timestamp(full_hour * 3600000000), '%Y-%m-%d %H:%M:%S'), tid, score FROM scores WHERE score > 1e-7"""

RESPONSE_SIZES_SQL = f"""{MESSAGE_FACTS}
SELECT strftime(date_trunc('hour', event_ts) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS time, sec_raw,
  list_sort(list(CASE WHEN bytes_sent = '-' THEN 0 ELSE try_cast(bytes_sent AS BIGINT) END)) AS sizes
FROM derived WHERE status = '200' AND sec_raw <> '' AND event_ts IS NOT NULL AND regexp_matches(bytes_sent, '^([0-9]+|-)$')
GROUP BY ALL"""
