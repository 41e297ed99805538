-- Places of every ride in order of the first thinned point near them, each with the newest text about its town and country.
WITH s AS (
    SELECT n.activity_id, n.place_id, n.town, n.country, min(n.seq) AS seq
    FROM {{nearest_place}} n JOIN {{sample_adaptive_stride}} k USING (activity_id, seq) JOIN {{_rides}} r USING (activity_id)
    GROUP BY ALL
),
t AS (
    SELECT town, country, kind, regexp_replace(content, '^\s+|\s+$', '', 'g') AS guide FROM completions
    WHERE kind IN ('place_history', 'place_description', 'place_summary') AND status = 'ok' AND regexp_matches(content, '\S')
    QUALIFY row_number() OVER (PARTITION BY town, country ORDER BY requested_at DESC, call_id DESC) = 1
)
SELECT s.activity_id, row_number() OVER (PARTITION BY s.activity_id ORDER BY s.seq) AS stop_no,
       s.place_id, s.town, s.country, t.kind AS guide_kind, t.guide
FROM s LEFT JOIN t ON t.town = s.town AND t.country = s.country
