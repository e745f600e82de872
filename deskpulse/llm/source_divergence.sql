-- Distances between the sources of each language, and each source's 50 most characteristic terms.
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
common AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN common USING (lang, term) GROUP BY ALL),
size AS (SELECT lang, count(*) AS v FROM common GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
  SELECT g.lang, g.source, c.term, coalesce(n, 0)::HUGEINT AS n,
         sum(coalesce(n, 0)) OVER (PARTITION BY g.lang, g.source)::HUGEINT AS total, v
  FROM groups g JOIN common c USING (lang) JOIN size USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (SELECT *, 1 + 1000000000 * (n + 5) // (total + 5 * v) AS p FROM cells),
everywhere AS (SELECT lang, term, sum(n) AS n, any_value(v) AS v FROM cells GROUP BY ALL),
overall AS (
  SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q FROM everywhere),
apart AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source),
found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
