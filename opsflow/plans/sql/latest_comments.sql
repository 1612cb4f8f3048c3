-- uses: fetched_items
SELECT video_id, rpid, user_name, content, like_count, declared_count,
       min(fetched_at) OVER sightings AS first_seen_at, fetched_at AS last_seen_at
FROM fetched_items
WHERE of_roots AND rpid IS NOT NULL
WINDOW sightings AS (PARTITION BY video_id, rpid)
QUALIFY row_number() OVER (sightings ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
