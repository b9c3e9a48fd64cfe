WITH after_1 AS (
    SELECT 1 AS run, * FROM change_requests WHERE ingestion_date <= DATE '2026-03-31'
), after_2 AS (
    FROM after_1 UNION ALL
    SELECT 2, c.* FROM change_requests c, (SELECT max(modified_at) AS mark FROM after_1)
    WHERE ingestion_date <= DATE '2026-06-30' AND (mark IS NULL OR modified_at > mark)
), after_3 AS (
    FROM after_2 UNION ALL
    SELECT 3, c.* FROM change_requests c, (SELECT max(modified_at) AS mark FROM after_2)
    WHERE mark IS NULL OR modified_at > mark
), after_4 AS (
    FROM after_3 UNION ALL
    SELECT 4, c.* FROM change_requests c, (SELECT max(modified_at) AS mark FROM after_3)
    WHERE mark IS NULL OR modified_at > mark
)
SELECT run, request_id, modified_at, ingestion_date, status FROM after_4
