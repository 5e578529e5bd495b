SELECT d.*, curve_principal, curve_principal::DOUBLE * pow(1.1::DOUBLE, days / 365) AS curve_10
FROM ${days_since_start} d JOIN ${settings} USING (portfolio_id)
