-- The days that the history has a row for.
SELECT portfolio_id, date FROM ${savings_series}
UNION SELECT portfolio_id, date FROM ${valued_positions}
