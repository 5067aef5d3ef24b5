"""DuckDB SQL stating what phrase mining returns, with its production parameters."""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
totals AS (SELECT lang, sum(len(w)) AS n FROM pieces GROUP BY 1),
grams AS (
  SELECT lang, w[i : i + k - 1] AS words, count(*) AS n
  FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM pieces, (SELECT unnest([1, 2, 3, 4]) AS k)) GROUP BY 1, 2),
phrases AS (SELECT lang, words, n AS a FROM grams WHERE n >= 30 AND len(words) > 1),
cuts AS (
  SELECT p.*, k, l.n AS l, r.n AS r, CAST(2000000 * CAST(a AS HUGEINT) // (l.n + r.n) AS BIGINT) AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM phrases) p
  JOIN grams l ON l.lang = p.lang AND l.words = p.words[1 : k] JOIN grams r ON r.lang = p.lang AND r.words = p.words[k + 1 :]),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1),
inner_phrases AS (
  SELECT DISTINCT lang, words[i : i + k - 1] AS words, a
  FROM (SELECT *, unnest(range(1, len(words) - k + 2)) AS i FROM phrases, (SELECT unnest([2, 3]) AS k) WHERE k < len(words))),
kept AS (
  SELECT s.* FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM inner_phrases i WHERE i.lang = s.lang AND i.words = s.words AND 100 * i.a >= 80 * s.a)),
ranked AS (
  SELECT *, array_to_string(words, ' ') AS phrase,
         row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ') COLLATE C) AS rank
  FROM kept)
SELECT r.lang, rank, phrase, a, l, r, CAST(n AS BIGINT) AS n, score FROM ranked r JOIN totals t ON t.lang = r.lang WHERE rank <= 2000"""
