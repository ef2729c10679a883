-- Every status id once.
SELECT DISTINCT id AS post_id, timezone('UTC', created_at) AS created_at, timezone('UTC', received_at) AS received_at, lang, "user".id AS author_id
FROM statuses
