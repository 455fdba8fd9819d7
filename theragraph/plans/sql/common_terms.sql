-- Terms shared by the statements. They form the WITH clause in front of each.
labels AS (SELECT unnest(['Disease', 'Compound', 'Gene', 'Anatomy']) AS label),
node_rows AS (
    SELECT n.*, coalesce(l.label, 'Other') AS label
    FROM (SELECT 0::BIGINT AS load_no, * FROM raw_nodes UNION ALL BY NAME SELECT * FROM node_updates) n
    LEFT JOIN labels l ON l.label = n.kind
    WHERE id IS NOT NULL
),
edge_rows AS (SELECT 0::BIGINT AS load_no, * FROM raw_edges UNION ALL BY NAME SELECT * FROM edge_updates),
id_arrivals AS (SELECT id, min(load_no) AS load_no FROM node_rows GROUP BY id),
judged_edge_rows AS (
    SELECT e.*, coalesce(metaedge <> '' AND s.load_no <= e.load_no AND t.load_no <= e.load_no, false) AS accepted
    FROM edge_rows e
    LEFT JOIN id_arrivals s ON s.id = e.source
    LEFT JOIN id_arrivals t ON t.id = e.target
),

-- The first release.
entities AS (
    SELECT id, coalesce(last(name ORDER BY ord), '') AS name, coalesce(last(kind ORDER BY ord), '') AS kind
    FROM raw_nodes WHERE id IS NOT NULL GROUP BY id
),
kinds AS (SELECT id, kind, last(name ORDER BY ord) AS name FROM raw_nodes WHERE id IS NOT NULL GROUP BY id, kind),
diseases AS (SELECT id AS disease_id FROM kinds WHERE kind = 'Disease'),
genes AS (SELECT id AS gene_id FROM kinds WHERE kind = 'Gene'),
compounds AS (SELECT id AS compound_id, name AS compound_name FROM kinds WHERE kind = 'Compound'),
graph_nodes AS (SELECT label, id, last(name ORDER BY ord) AS name FROM node_rows WHERE load_no = 0 GROUP BY label, id),
graph_edges AS (
    SELECT DISTINCT source, metaedge, target FROM raw_edges
    WHERE metaedge <> '' AND source IN (SELECT id FROM entities) AND target IN (SELECT id FROM entities)
),
typed_edges AS (
    SELECT e.*, s.kind || '>' || t.kind AS ends
    FROM graph_edges e JOIN kinds s ON s.id = e.source JOIN kinds t ON t.id = e.target
),
treatments AS (
    SELECT DISTINCT source AS compound_id, target AS disease_id
    FROM typed_edges WHERE ends = 'Compound>Disease' AND metaedge IN ('CtD', 'CpD')
),
compound_genes AS (
    SELECT source AS compound_id, metaedge AS compound_code, target AS gene_id
    FROM typed_edges WHERE ends = 'Compound>Gene' AND metaedge IN ('CbG', 'CuG', 'CdG')
),
bindings AS (SELECT compound_id, gene_id FROM compound_genes WHERE compound_code = 'CbG'),
coded_disease_genes AS (
    SELECT source AS disease_id, metaedge AS disease_code, target AS gene_id
    FROM typed_edges WHERE ends = 'Disease>Gene' AND metaedge IN ('DuG', 'DdG', 'DaG')
),
genes_of_diseases AS (SELECT DISTINCT disease_id, gene_id FROM coded_disease_genes),
anatomy_genes AS (
    SELECT source AS anatomy_id, metaedge AS anatomy_code, target AS gene_id
    FROM typed_edges WHERE ends = 'Anatomy>Gene' AND metaedge IN ('AuG', 'AdG')
),
body_sites AS (
    SELECT source AS disease_id, target AS anatomy_id
    FROM typed_edges WHERE ends = 'Disease>Anatomy' AND metaedge = 'DlA'
),
gene_links AS (SELECT source AS src, metaedge, target AS dst FROM typed_edges WHERE ends = 'Gene>Gene' AND src <> dst),
interactions AS (
    SELECT src, dst FROM gene_links WHERE metaedge = 'GiG' UNION SELECT dst, src FROM gene_links WHERE metaedge = 'GiG'
),
gene_control AS (SELECT src, dst FROM gene_links WHERE metaedge = 'Gr>G'),
regulation_paths AS (
    SELECT disease_id, anatomy_id, anatomy_code, gene_id, compound_code, compound_id,
        (anatomy_code = 'AuG') <> (compound_code = 'CuG') AS opposing, known IS NOT NULL AS known_drug
    FROM body_sites
    JOIN anatomy_genes USING (anatomy_id)
    JOIN compound_genes USING (gene_id)
    LEFT JOIN (SELECT *, true AS known FROM treatments) USING (compound_id, disease_id)
    WHERE compound_code <> 'CbG'
),
candidates AS (
    SELECT *, (row_number() OVER (PARTITION BY disease_id ORDER BY compound_name NULLS LAST, compound_id))::INT AS place
    FROM (SELECT DISTINCT disease_id, compound_id FROM regulation_paths WHERE opposing AND NOT known_drug)
    JOIN compounds USING (compound_id)
),

-- Profiles, for every way of combining nodes and edges of the first release (false) or of all loads (true).
profile_lists AS (
    SELECT list_name, unnest(codes) AS metaedge
    FROM (VALUES ('drugs', ['CtD', 'CpD']), ('genes', ['DuG', 'DdG', 'DaG']), ('anatomies', ['DlA']))
        AS lists(list_name, codes)
),
editions AS (SELECT unnest([false, true]) AS with_updates),
edition_nodes AS (
    SELECT with_updates AS all_nodes, id,
        coalesce(last(name ORDER BY load_no, ord), '') AS name, last(kind ORDER BY load_no, ord) AS kind
    FROM node_rows JOIN editions ON with_updates OR load_no = 0 GROUP BY ALL
),
edition_ties AS (
    SELECT with_updates AS all_edges, list_name, metaedge AS relation,
        if(metaedge IN ('CtD', 'CpD'), target, source) AS disease_id,
        if(metaedge IN ('CtD', 'CpD'), source, target) AS id,
        min([load_no, ord]) AS seen
    FROM edge_rows JOIN profile_lists USING (metaedge) JOIN editions ON with_updates OR load_no = 0 GROUP BY ALL
),
edition_entries AS (
    SELECT *, {id: id, name: name, relation: relation} AS entry FROM edition_ties JOIN edition_nodes USING (id)
),
edition_profiles AS (
    SELECT d.all_nodes, with_updates AS all_edges, d.id AS disease_id, d.name,
        coalesce(list(entry ORDER BY seen) FILTER (list_name = 'drugs'), []) AS drugs,
        coalesce(list(entry ORDER BY seen) FILTER (list_name = 'genes'), []) AS genes,
        coalesce(list({id: e.id, name: e.name} ORDER BY seen) FILTER (list_name = 'anatomies'), []) AS anatomies
    FROM edition_nodes d
    JOIN editions ON with_updates OR NOT d.all_nodes
    LEFT JOIN edition_entries e ON e.disease_id = d.id AND e.all_nodes = d.all_nodes AND e.all_edges = with_updates
    WHERE d.kind = 'Disease' GROUP BY 1, 2, 3, 4
),
profiles AS (SELECT * EXCLUDE (all_nodes, all_edges) FROM edition_profiles WHERE NOT all_edges),
profile_names AS (
    SELECT disease_id, name,
        [e.name FOR e IN drugs] AS drugs, [e.name FOR e IN genes] AS genes, [e.name FOR e IN anatomies] AS anatomies
    FROM profiles
),
profile_texts AS (
    SELECT disease_id, name,
        if(len(drugs) = 0, '(none)', array_to_string(drugs, ', ')) AS drugs,
        if(len(genes) = 0, '(none)', array_to_string(genes, ', ')) AS genes,
        if(len(anatomies) = 0, '(none)', array_to_string(anatomies, ', ')) AS anatomies
    FROM profile_names
),
profile_rows AS (SELECT e.*, list_name AS edge_class FROM raw_edges e JOIN profile_lists USING (metaedge)),

-- Counts over edge rows as delivered.
compound_rows AS (SELECT * FROM edge_rows WHERE starts_with(source, 'Compound::') AND target IS NOT NULL),
compound_degrees AS (
    SELECT source AS compound_id,
        count(DISTINCT target) FILTER (metaedge IN ('CbG', 'CuG', 'CdG')) AS gene_count,
        count(DISTINCT target) FILTER (metaedge IN ('CtD', 'CpD')) AS disease_count,
        row_number() OVER (ORDER BY gene_count DESC, source) AS rank
    FROM compound_rows WHERE load_no = 0 AND metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD') GROUP BY source
),
named_degrees AS (
    SELECT *, compound_name || repeat(' ', 35 - length(compound_name)) || printf(' %8d', gene_count) AS line
    FROM (
        SELECT compound_id, gene_count, disease_count, coalesce(compound_name, compound_id) AS compound_name
        FROM compound_degrees LEFT JOIN compounds USING (compound_id)
    )
),
drugs_per_disease AS (
    SELECT target AS id, count(DISTINCT source) AS degree
    FROM compound_rows WHERE load_no = 0 AND metaedge IN ('CtD', 'CpD') GROUP BY target
),

requests AS (
    SELECT DISTINCT * REPLACE (regexp_replace(argument, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS argument)
    FROM lookup_requests
),

-- Files.
file_lines AS (
    SELECT content, file_name, regexp_replace(line, '\r$', '') AS text,
        row_number() OVER (ORDER BY content, file_name, ord) AS place,
        ord = min(ord) OVER (PARTITION BY content, file_name) AS is_first,
        first_value(text) OVER (PARTITION BY content, file_name ORDER BY ord) AS header
    FROM (SELECT 'nodes' AS content, * FROM node_lines UNION ALL SELECT 'edges', * FROM edge_lines)
),
plain_fields AS (SELECT *, string_split(text, chr(9)) AS fields FROM file_lines WHERE text <> header),
quoted_fields AS (
    SELECT *, [
        if(starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
            field)
        FOR field IN regexp_extract_all(chr(9) || text, '\t((?:"(?:[^"]|"")*"?)?[^\t]*)', 1)
    ] AS fields
    FROM file_lines
),
file_columns AS (
    SELECT content, file_name, name, max(n) AS n
    FROM (
        SELECT content, file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS n
        FROM quoted_fields WHERE is_first
    )
    GROUP BY ALL
),
file_records AS (
    SELECT content, file_name, place, text = header AS is_header,
        map(list(name), list(coalesce(fields[n], ''))) AS record
    FROM quoted_fields JOIN file_columns USING (content, file_name)
    WHERE NOT is_first AND text <> '' GROUP BY ALL
),
file_nodes AS (
    SELECT file_name, place, record['id'] AS id,
        coalesce(record['name'], '') AS name, coalesce(record['kind'], '') AS kind
    FROM file_records WHERE content = 'nodes' AND id IS NOT NULL
),
file_edges AS (
    SELECT file_name, place, is_header,
        record['source'] AS source, record['metaedge'] AS metaedge, record['target'] AS target
    FROM file_records WHERE content = 'edges' AND source || metaedge || target IS NOT NULL
)
