WITH readings AS (
    SELECT *, TRY_CAST(trim(cumulative_value, ' ') AS DOUBLE) AS n
    FROM (SELECT DISTINCT * FROM web_snapshots)
    WHERE regexp_full_match(trim(cumulative_value, ' '), '-?[0-9]+(\.[0-9]+)?')
), levels AS (
    SELECT source_page, load_date, 'activeuser' AS metric, '' AS click_text, max(n) AS level
    FROM readings WHERE event_name = 'totaluser' GROUP BY 1, 2
    UNION ALL
    SELECT source_page, load_date, 'daily_' || event_name, '', sum(n)
    FROM readings WHERE event_name IN ('download', 'form_submit') GROUP BY 1, 2, 3
    UNION ALL
    SELECT source_page, load_date, 'daily_click', click_text, sum(n)
    FROM readings WHERE click_text <> '' GROUP BY 1, 2, 4
), changes AS (
    SELECT source_page, load_date, metric, click_text,
           level - coalesce(lag(level) OVER (PARTITION BY source_page, metric, click_text
               ORDER BY load_date), 0) AS value
    FROM levels
), engagement AS (
    SELECT source_page, load_date, max(n) AS spent
    FROM readings WHERE event_name = 'user_engagement' AND coalesce(click_text, '') = '' GROUP BY 1, 2
)
FROM changes
UNION ALL
SELECT source_page, load_date, 'avg_engagement_time', '', CASE WHEN value > 0 THEN spent / value END
FROM changes LEFT JOIN engagement USING (source_page, load_date)
WHERE metric = 'activeuser'
