-- Neighbourhoods that each user hasn't opened, by their likeness to all that the user opened.
WITH requests AS (
    SELECT TRY_CAST(value AS JSON) AS j FROM request_log WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), seen AS (
    SELECT DISTINCT j->>'$.user' AS u, j->>'$.parameter.gu[0]' AS gu, j->>'$.parameter.dong[0]' AS dong
    FROM requests WHERE j->>'$.url' = '/dongDetail' AND j->>'$.user' <> 'AnonymousUser'
), opened AS (
    SELECT * FROM seen WHERE gu IS NOT NULL AND dong IS NOT NULL
), viewers AS (
    SELECT gu, dong, count(*) AS n FROM opened GROUP BY ALL
), alike AS (
    SELECT a.gu AS a_gu, a.dong AS a_dong, b.gu, b.dong, count(*) AS n_both FROM opened a JOIN opened b USING (u)
    WHERE (a.gu, a.dong) <> (b.gu, b.dong) GROUP BY ALL
), likeness AS (
    SELECT a_gu, a_dong, alike.gu, alike.dong, n_both / sqrt(va.n * vb.n) AS l FROM alike
    JOIN viewers va ON va.gu = a_gu AND va.dong = a_dong JOIN viewers vb ON vb.gu = alike.gu AND vb.dong = alike.dong
), scores AS (
    SELECT o.u, l.gu, l.dong, round(sum(l.l), 9) AS score FROM opened o JOIN likeness l ON o.gu = a_gu AND o.dong = a_dong
    GROUP BY ALL
), ranked AS (
    SELECT u, gu, dong, score, row_number() OVER (PARTITION BY u ORDER BY score DESC, gu, dong) AS rank
    FROM scores ANTI JOIN opened USING (u, gu, dong) WHERE score > 0
)
SELECT u AS "user", CAST(rank AS INTEGER) AS rank, gu, dong, score FROM ranked WHERE rank <= 3
