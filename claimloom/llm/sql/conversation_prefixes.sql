-- Reads `paths`, with a row per conv_id whose `path` lists the role and text of its turns.
WITH visits AS MATERIALIZED (
    SELECT conv_id, depth, depth = len(path) AS ends, sha256(to_json(path[:depth])) AS node,
           if(depth > 0, sha256(to_json(path[:depth - 1])), NULL) AS parent,
           coalesce(len(regexp_extract_all(path[depth].text, '[^\x20\x09-\x0D]+')), 0) AS n_words
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
),
nodes AS MATERIALIZED (
    SELECT node, parent, depth, n_words, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM visits
    GROUP BY node, parent, depth, n_words
),
children AS (SELECT parent AS node, count(*) AS n_children FROM nodes GROUP BY parent),
below AS (
    SELECT DISTINCT above.node AS top, lower.node
    FROM visits above JOIN visits lower ON above.conv_id = lower.conv_id AND above.depth <= lower.depth
),
subtrees AS (
    SELECT top AS node, count(*) - count(n_children) AS n_leaves, sum((n_convs - 1) * n_words)::BIGINT AS saved_tokens
    FROM below JOIN nodes USING (node) LEFT JOIN children USING (node)
    GROUP BY top
)
SELECT nodes.conv_id, nodes.depth, parents.conv_id AS parent_conv_id, nodes.n_convs,
       coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, nodes.ends_sha256
FROM nodes JOIN subtrees USING (node) LEFT JOIN children USING (node)
LEFT JOIN nodes parents ON nodes.parent = parents.node
