WITH deepest AS (
  SELECT *, (peak - net_worth)::DOUBLE / peak AS drawdown
  FROM (
    SELECT *, max(net_worth) OVER (PARTITION BY portfolio_id ORDER BY month_end) AS peak
    FROM ${month_end_net_worth}
  )
  WHERE peak > 0 AND net_worth < peak
  QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY drawdown DESC, month_end) = 1
)
SELECT portfolio_id, min(m.month_end) FILTER (m.net_worth = peak) AS peak_date, peak AS peak_value,
       d.month_end AS trough_date, d.net_worth AS trough_value, drawdown,
       min(m.month_end) FILTER (m.month_end > d.month_end AND m.net_worth >= peak) AS recovered_on
FROM deepest d JOIN ${month_end_net_worth} m USING (portfolio_id)
GROUP BY portfolio_id, peak, d.month_end, d.net_worth, drawdown
