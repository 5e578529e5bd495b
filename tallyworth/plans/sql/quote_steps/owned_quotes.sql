SELECT portfolio_id, q.* FROM ${quote_universe} JOIN ${convert_currency} q USING (feed, code)
