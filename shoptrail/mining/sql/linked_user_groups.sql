WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(user_session, '00000000-0000-0000-0000-000000000000') AS token
    FROM raw_events
    WHERE user_id IS NOT NULL
),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM uses a JOIN uses b USING (token)),
reached AS (
    SELECT user_id, user_id AS member FROM uses
    UNION
    SELECT reached.user_id, other FROM reached JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
