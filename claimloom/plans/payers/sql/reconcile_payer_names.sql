-- uses: canonical_payers, folded_names
WITH counted AS (
    SELECT payer, count(*) AS plan_count FROM canonical_payers WHERE payer IS NOT NULL GROUP BY payer
), managed AS (
    SELECT payer, max(label) AS owner
    FROM code_lists JOIN folded_names ON name = code WHERE list_name = 'payer_account' GROUP BY payer
)
SELECT payer,
       CASE WHEN owner IS NULL THEN 'plans_only' WHEN plan_count IS NULL THEN 'accounts_only'
            ELSE 'both' END AS presence,
       coalesce(plan_count, 0) AS plans, owner
FROM counted
FULL JOIN managed USING (payer)
