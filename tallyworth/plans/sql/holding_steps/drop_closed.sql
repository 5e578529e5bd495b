SELECT * FROM ${net_positions} WHERE qty <> 0
