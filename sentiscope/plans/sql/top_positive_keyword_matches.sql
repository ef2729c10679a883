-- Five best strictly positive compact-archive rows containing 'Night Market'.
SELECT CAST(row_number() OVER (ORDER BY score DESC, text DESC) AS INTEGER) AS position, score, text
FROM (SELECT score, coalesce(text, '') AS text FROM compact_archive
      WHERE score > 0 AND contains(coalesce(text, ''), 'Night Market')
      ORDER BY score DESC, text DESC LIMIT 5)
