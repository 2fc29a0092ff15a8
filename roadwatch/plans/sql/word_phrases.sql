-- Log-likelihood of each pair of neighbouring words, against words that follow each other by chance.
WITH lines AS (
  SELECT list_filter(regexp_split_to_array(lower(any_value(text)), '[^a-z0-9_]+'), lambda w: w <> '') AS ws
  FROM text_lines GROUP BY line_id
), words AS (
  SELECT unnest(ws[:-2]) AS first_word, unnest(ws[2:]) AS second_word FROM lines WHERE len(ws) > 1
), pairs AS (
  SELECT first_word, second_word, count(*) AS count FROM words GROUP BY ALL
), cells AS (
  SELECT *, sum(count) OVER (PARTITION BY first_word)::DOUBLE AS r, sum(count) OVER (PARTITION BY second_word)::DOUBLE AS c,
         sum(count) OVER ()::DOUBLE AS n
  FROM pairs
), scores AS (
  SELECT *, 2 * (count * ln(count * n / (r * c))
                 + CASE WHEN r > count THEN (r - count) * ln((r - count) * n / (r * (n - c))) ELSE 0 END
                 + CASE WHEN c > count THEN (c - count) * ln((c - count) * n / ((n - r) * c)) ELSE 0 END
                 + CASE WHEN n - r - c + count > 0 THEN (n - r - c + count) * ln((n - r - c + count) * n / ((n - r) * (n - c))) ELSE 0 END) AS score
  FROM cells WHERE count >= 5 AND count * n > r * c
)
SELECT first_word, second_word, count, score FROM scores WHERE score >= 10.83
