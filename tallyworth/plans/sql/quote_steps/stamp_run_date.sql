SELECT * REPLACE (strftime(date, '%d-%b-%Y') AS date) FROM ${current_prices}
