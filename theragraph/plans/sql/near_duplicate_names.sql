-- Two names are one edit apart if they agree once a character is blanked out in both, or dropped from one.
WITH spelt AS (
    SELECT kind, id, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM kinds WHERE kind IN ('Compound', 'Disease') AND length(text) >= 6
),
gaps AS (
    SELECT kind, id, text, left(text, n) AS head, unnest([substr(text, n + 1), substr(text, n + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(text) + 1)) AS n FROM spelt)
)
SELECT DISTINCT kind, a.id AS id_a, b.id AS id_b, (a.text <> b.text)::INT AS distance
FROM gaps a JOIN gaps b USING (kind, head, tail) WHERE a.id < b.id
