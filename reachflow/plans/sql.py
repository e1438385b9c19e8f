"""Shared building blocks of the DuckDB SQL that states, independently of the
Spark plans, what several jobs return. Tests run these statements over the
same Parquet tables (registered as views under their table names) and compare.

The graph is stated as "latest change at or before a tick", a different
formulation from the validity intervals the Spark jobs use.
"""

# Distinct messages with a valid created_time; et is the UTC time, es its
# epoch seconds.
EVENTS_CTE = """
WITH ev AS (
  SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) *,
         try_strptime(created_time, '%Y-%m-%d %H:%M:%S') AS et
  FROM event_log
  WHERE regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(created_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), evs AS (
  SELECT *, epoch(et)::BIGINT AS es FROM ev
), win AS (
  SELECT evs.*, k,
         make_timestamp(k * 90 * 1000000) AS window_start,
         make_timestamp((k * 90 + 360) * 1000000) AS window_end
  FROM evs, generate_series(floor((es - 360) / 90)::BIGINT + 1, floor(es / 90)::BIGINT) AS t(k)
), gch AS (
  SELECT fu, fr, tick, bool_and(is_add) AS present FROM (
    SELECT CASE WHEN event = 'create-user' THEN username ELSE followed_username END AS fu,
           CASE WHEN event = 'create-user' THEN username ELSE follower_username END AS fr,
           floor(es / 90)::BIGINT AS tick,
           event <> 'unfollow' AS is_add
    FROM evs WHERE event IN ('create-user', 'follow', 'unfollow')
  ) WHERE fu IS NOT NULL AND fr IS NOT NULL
  GROUP BY fu, fr, tick
), gall AS (
  SELECT fu, fr, tick, present FROM gch
  UNION ALL
  SELECT followed_username, follower_username, -4611686018427387904, true FROM follow_edges
), ups AS (
  SELECT window_start, window_end, k, username, created_time, tags, es AS up_es FROM win WHERE event = 'photo-upload'
), rxs AS (
  SELECT window_start, k, followed_username, photo_id, follower_username, event FROM win WHERE event IN ('like', 'comment')
), pairs AS (
  SELECT u.window_start, u.window_end, u.k, u.username, u.created_time AS photo_id, u.tags AS tag,
         r.follower_username AS reactor, r.event
  FROM ups u JOIN rxs r
    ON r.window_start = u.window_start AND r.followed_username = u.username AND r.photo_id = u.created_time
)
"""

# Followers of (window, tag, seed) rows in the graph after the window's last
# tick (k + 3 in ticks of 90 s): the latest change of each edge at or before
# that tick must leave it present.
AUDIENCE_CTE = """
, audience_src AS (
  SELECT s.window_start, s.window_end, s.tag, s.seed, g.fr AS viewer, g.tick, g.present
  FROM seeds s JOIN gall g ON g.fu = s.seed AND g.tick <= s.k + 3
), audience AS (
  SELECT window_start, window_end, tag, seed, viewer
  FROM audience_src
  GROUP BY window_start, window_end, tag, seed, viewer
  HAVING arg_max(present, tick)
)
"""

# Distinct raw live messages classified as usable events or rejects.
WIRE_CTE = """
WITH wm AS (
  SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) * FROM wire_messages
), wj AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                 THEN value END AS js
  FROM wm
), wp AS (
  SELECT msg_topic, msg_partition, msg_offset, msg_key, arrival_time, value, js,
         json_extract_string(js, '$.event') AS event,
         json_extract_string(js, '$.created_time') AS created_time,
         json_extract_string(js, '$.partition_date') AS pd,
         json_extract_string(js, '$.username') AS username,
         json_extract_string(js, '$.full_name') AS full_name,
         json_extract_string(js, '$.tags') AS tags,
         json_extract_string(js, '$.photo_link') AS photo_link,
         json_extract_string(js, '$.latitude') AS latitude,
         json_extract_string(js, '$.longitude') AS longitude,
         json_extract_string(js, '$.follower_username') AS follower_username,
         json_extract_string(js, '$.followed_username') AS followed_username,
         json_extract_string(js, '$.photo_id') AS photo_id,
         json_extract_string(js, '$.text') AS text
  FROM wj
), wc AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS et,
  FROM wp
), wr AS (
  SELECT *, CASE WHEN js IS NULL THEN 'not_json' WHEN event IS NULL THEN 'no_event'
                 WHEN et IS NULL THEN 'bad_time' END AS reason
  FROM wc
), wev AS (
  SELECT msg_topic, msg_partition, msg_offset, msg_key, arrival_time, event, created_time,
         coalesce(pd, substr(created_time, 1, 10)) AS partition_date, username, full_name, tags, photo_link,
         latitude, longitude, follower_username, followed_username, photo_id, text, et AS event_time,
         epoch(et)::BIGINT AS es
  FROM wr WHERE reason IS NULL
)
"""


# Archive and live events together, each message once, with epoch seconds.
BOTH_LOGS_CTE = WIRE_CTE + """
, lev AS (
  SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) *,
         try_strptime(created_time, '%Y-%m-%d %H:%M:%S') AS et
  FROM event_log
  WHERE regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(created_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), both_ev AS (
  SELECT 'log' AS src, event, created_time, username, full_name, follower_username, followed_username, epoch(et)::BIGINT AS es
  FROM lev
  UNION ALL
  SELECT 'wire', event, created_time, username, full_name, follower_username, followed_username, es FROM wev
), gch AS (
  SELECT fu, fr, tick, bool_and(is_add) AS present FROM (
    SELECT CASE WHEN event = 'create-user' THEN username ELSE followed_username END AS fu,
           CASE WHEN event = 'create-user' THEN username ELSE follower_username END AS fr,
           floor(es / 90)::BIGINT AS tick, event <> 'unfollow' AS is_add
    FROM both_ev WHERE event IN ('create-user', 'follow', 'unfollow')
  ) WHERE fu IS NOT NULL AND fr IS NOT NULL GROUP BY fu, fr, tick
), gall AS (
  SELECT fu, fr, tick, present FROM gch
  UNION ALL
  SELECT followed_username, follower_username, -4611686018427387904, true FROM follow_edges
)
"""
