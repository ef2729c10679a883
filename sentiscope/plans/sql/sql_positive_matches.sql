-- Positive compact-archive rows containing 'Night Market'.
SELECT score, coalesce(text, '') AS text FROM compact_archive
WHERE contains(coalesce(text, ''), 'Night Market') AND score > 0
