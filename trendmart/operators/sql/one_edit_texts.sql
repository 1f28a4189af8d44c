-- Pairs of `spelled` texts one code point apart. Such texts agree in their first two or last two
-- code points.
spellings AS (
    SELECT text, length(text) AS size, unnest(['<' || left(text, 2), '>' || right(text, 2)]) AS outer_end
    FROM spelled WHERE length(text) >= 5
),
spelling_pairs AS (
    SELECT DISTINCT a.text AS a, b.text AS b, a.size AS size_a, b.size AS size_b
    FROM spellings a JOIN spellings b ON a.outer_end = b.outer_end AND abs(a.size - b.size) <= 1 AND a.text <> b.text
    WHERE left(a.text, a.size // 2) = left(b.text, a.size // 2)
       OR right(a.text, a.size // 2) = right(b.text, a.size // 2)
),
first_differences AS (
    SELECT *, list_filter(range(1, size_a + 2), lambda i: a[i] <> b[i])[1] AS place FROM spelling_pairs
),
one_edit AS (
    SELECT a, b, size_a - size_b AS growth
    FROM first_differences
    WHERE substr(a, place + (size_a >= size_b)::INT) = substr(b, place + (size_b >= size_a)::INT)
)
