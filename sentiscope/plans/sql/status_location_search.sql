-- First three English statuses matching 'night market', with location fields.
WITH s AS (SELECT DISTINCT id, CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END AS text, geo.coordinates AS geo, coordinates.coordinates AS coordinates,
                  place.full_name AS place_name, "user".location AS user_location, "user".geo_enabled AS geo_enabled
           FROM statuses WHERE lang = 'en')
SELECT id AS post_id, text, geo, coordinates, place_name, user_location, geo_enabled FROM s
WHERE text IS NOT NULL AND regexp_matches(text, 'night market', 'i') ORDER BY id LIMIT 3
