SELECT portfolio_id, date_trunc('week', date)::DATE AS week_start,
       count(*) FILTER (NOT late) AS entries, count(*) FILTER (late) AS late_entries,
       sum(if(NOT late AND qty > 0, qty, 0))::DECIMAL(28,8) AS cash_in,
       sum(if(NOT late AND qty < 0, -qty, 0))::DECIMAL(28,8) AS cash_out
FROM (SELECT *, entered_at::DATE - date > 7 AS late FROM ${typed_entries})
WHERE unit_type = 'dollars' AND date IS NOT NULL
GROUP BY ALL
