SELECT portfolio_id,
       sum(if(account_class IN ('index', 'speculative'), qty, 0))::DECIMAL(28,8) AS earmark
FROM ${ledger_cash}
GROUP BY portfolio_id
