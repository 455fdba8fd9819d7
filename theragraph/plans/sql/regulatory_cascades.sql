WITH RECURSIVE walks AS (
    SELECT compound_id, gene_id, 0 AS hops, gene_id AS via_target FROM bindings
    UNION
    SELECT compound_id, dst, hops + 1, via_target FROM walks JOIN gene_control ON src = gene_id WHERE hops < 3
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY compound_id, gene_id ORDER BY hops, via_target) = 1
