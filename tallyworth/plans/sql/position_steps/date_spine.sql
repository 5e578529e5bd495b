SELECT * FROM ${calendar} UNION SELECT portfolio_id, date FROM ${movements}
