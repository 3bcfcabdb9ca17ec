WITH movements AS (FROM ${ledger_with_feed})
FROM (WITH inventory_ledger AS (FROM movements) FROM ${daily_business_kpis})
