SELECT d.portfolio_id, d.date, coalesce(b.bank_cash, 0) AS bank_cash, d.injection,
       coalesce(i.injected, 0) AS injected
FROM ${align_series} d
ASOF LEFT JOIN ${bank_totals} b ON b.portfolio_id = d.portfolio_id AND b.date <= d.date
ASOF LEFT JOIN ${cumulative_injections} i ON i.portfolio_id = d.portfolio_id AND i.date <= d.date
